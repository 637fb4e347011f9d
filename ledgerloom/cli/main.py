"""CLI entry point: argument parsing and command dispatch."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

import ledgerloom
from ledgerloom.cli import audits, loading, questions, repairs
from ledgerloom.cli.framework import BAD_ARGUMENTS, SUCCESS, Command, Invocation
from ledgerloom.functions.ranges import InvalidRange

COMMANDS = [
    item
    for module in (loading, audits, repairs, questions)
    for item in vars(module).values()
    if isinstance(item, Command)
]


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(prog="ledgerloom", description=ledgerloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = command.handler.__doc__
        subparser = subparsers.add_parser(
            command.name, help=description, description=description
        )
        subparser.set_defaults(handler=command.handler)
        subparser.add_argument("--store", required=True, help="the warehouse to read")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(ledgerloom.__name__).setLevel(logging.INFO)
    try:
        return args.handler(Invocation(args)) or SUCCESS
    except InvalidRange as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return BAD_ARGUMENTS
