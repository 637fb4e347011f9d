"""Helpers for declaring CLI commands and options, and the context passed to each command."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ranges import (
    HeightRange,
    InvalidRange,
    MonthRange,
    parse_month,
)
from ledgerloom.session import build_session
from ledgerloom.sources.reports import FORMAT_OPTIONS, write_report
from ledgerloom.sources.warehouse import Warehouse

SUCCESS, FAILURE, BAD_ARGUMENTS = 0, 1, 2
MAX_DISPLAY_ROWS = 200


@dataclass(frozen=True)
class Option:
    """The arguments for a single ``add_argument`` call."""

    name: str
    settings: dict[str, Any]


def option(name: str, help_text: str, **settings: Any) -> Option:
    """Declare a command-line argument with its help text."""
    return Option(name, {"help": help_text, **settings})


def flag(name: str, help_text: str) -> Option:
    """Declare a boolean flag."""
    return option(name, help_text, action="store_true")


def positive(text: str) -> int:
    """Parse a positive integer, for use as an argparse ``type``."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def month(text: str) -> int:
    """Parse a YYYYMM month, for use as an argparse ``type``."""
    try:
        return parse_month(text)
    except InvalidRange as error:
        raise ArgumentTypeError(str(error)) from error


OUT_OPTION = option(
    "--out", "write the whole result into this folder instead of showing its first rows"
)


def report_options(default_format: str = "csv") -> tuple[Option, ...]:
    """Return the output options used by ``Invocation.report``."""
    return OUT_OPTION, option(
        "--format",
        "the format of the written result",
        choices=FORMAT_OPTIONS,
        default=default_format,
    )


TARGET_OPTION = option(
    "--target", "the warehouse to write to; it may be the store itself", required=True
)
HEIGHT_OPTIONS = (
    option("--start", "the first height", type=int),
    option("--stop", "the last height", type=int),
)
MONTH_OPTIONS = (
    option("--month", "a single month, as YYYYMM", type=month),
    option("--from-month", "the first month of a range", type=month),
    option("--to-month", "the last month of a range", type=month),
)


class Invocation:
    """A command's parsed arguments, with the Spark session and warehouses they specify."""

    def __init__(self, args: Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.master)

    @property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.args.store)

    @property
    def target(self) -> Warehouse:
        return Warehouse(self.spark, self.args.target)

    def heights(self) -> HeightRange:
        """Return the range specified by the height options."""
        return HeightRange(self.args.start, self.args.stop)

    def months(self) -> MonthRange | None:
        """Return the range specified by the month options, or None for all months."""
        bounds = (self.args.from_month, self.args.to_month)
        if bounds == (None, None):
            return self.args.month and MonthRange(self.args.month, self.args.month)
        if None in bounds or self.args.month:
            raise InvalidRange(
                "give either --month or both --from-month and --to-month"
            )
        return MonthRange(*bounds)

    def report(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the report ``name`` if ``--out`` is set; otherwise show its first rows."""
        if self.args.out:
            print(write_report(df, self.args.out, name, self.args.format))
        else:
            print(name)
            df.show(MAX_DISPLAY_ROWS, truncate=False)


Handler = Callable[[Invocation], int | None]


@dataclass(frozen=True)
class Command:
    """A handler and its options. The command is named after the handler, which may return an exit code."""

    handler: Handler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.handler.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a ``Command``. The handler's docstring becomes the help text."""
    return lambda handler: Command(handler, options)
