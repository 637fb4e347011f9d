"""Readers for external text files: block documents and address ledger dumps."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions import lenient
from ledgerloom.functions.calendar import calendar_columns
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.sources.reports import CSV_DIALECT
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import COIN_AMOUNT, LEDGER, TEXT, struct

logger = logging.getLogger(__name__)

# Sentinel for a line with no height. No sync starts this low, so such a line never blocks one.
UNKNOWN_HEIGHT = -1

_CALENDAR_COLUMNS = calendar_columns("address", "block_time")
DUMP_COLUMNS = [name for name in LEDGER.columns if name not in _CALENDAR_COLUMNS]
NUMERIC_COLUMNS = [
    name for name in DUMP_COLUMNS if LEDGER.schema[name].dataType != TEXT
]


@dataclass(frozen=True)
class LedgerDump:
    """A dump's loaded ``rows``, each with a ``defaulted_fields`` count, and the count of defaulted values per column."""

    rows: DataFrame
    defaulted: dict[str, int]

    def ledger_rows(self, first_ingest_seq: int) -> DataFrame:
        """Return the rows with all ledger columns, shifting ``ingest_seq`` to start at ``first_ingest_seq``.

        The rows keep their relative order but follow all previously ingested rows.
        """
        (min_seq,) = self.rows.selectExpr("coalesce(min(ingest_seq), 0)").first()
        ingest_seq_expr = f"ingest_seq + {first_ingest_seq - min_seq:d}L AS ingest_seq"
        return (
            self.rows.fillna("")
            .selectExpr("* EXCEPT (ingest_seq)", ingest_seq_expr)
            .select("*", *aliased_columns(**_CALENDAR_COLUMNS))
        )


def read_documents(
    spark: SparkSession, path: str, first_fetch_seq: int = 0
) -> DataFrame:
    """Read files with one block document per line as node replies. Within a file, ``fetch_seq`` follows line order.

    The height comes from the document's ``height`` field or, if the JSON is truncated, from the first regex match.
    """
    json_height = "get_json_object(value, '$.height')"
    regex_height = r"""regexp_extract(value, '"height" *: *([0-9]+)')"""
    return spark.read.text(path).select(
        *aliased_columns(
            fetch_seq=f"{first_fetch_seq:d} + monotonically_increasing_id()",
            fetched_at="_metadata.file_modification_time",
            height=f"coalesce(try_cast({json_height} AS BIGINT), try_cast({regex_height} AS BIGINT), {UNKNOWN_HEIGHT})",
            doc="value",
        )
    )


def load_ledger_dump(
    spark: SparkSession, path: str, file_format: str, exact_amounts: bool = False
) -> LedgerDump:
    """Load one row per record from CSV files with a header or from JSON Lines, where any field may be a string.

    A number or timestamp that is missing, or that ``functions.lenient`` cannot parse, defaults to 0 and is counted;
    an actual 0 is not. Amounts are doubles unless ``exact_amounts`` is set. Strings are unchanged, except that
    null strings in CSV are read as empty.
    """
    if file_format == "json":
        raw_df = spark.read.schema(struct(**dict.fromkeys(DUMP_COLUMNS, TEXT))).json(
            path
        )
    else:
        raw_df = spark.read.options(
            header="true", escape=CSV_DIALECT["escape"], multiLine="true"
        ).csv(path)
        missing_columns = (
            f"'' AS {name}" for name in DUMP_COLUMNS if name not in raw_df.columns
        )
        raw_df = (
            raw_df.selectExpr("*", *missing_columns).select(*DUMP_COLUMNS).fillna("")
        )

    def build_parse_expr(name: str) -> str:
        if name not in NUMERIC_COLUMNS:
            return name
        if LEDGER.schema[name].dataType == COIN_AMOUNT:
            return (
                lenient.try_parse_amount(name)
                if exact_amounts
                else lenient.try_parse_double(name)
            )
        return (
            lenient.try_parse_unix_seconds(name)
            if name == "block_time"
            else lenient.try_parse_integer(name)
        )

    parsed = materialize(
        raw_df.select(
            *aliased_columns(**{name: build_parse_expr(name) for name in DUMP_COLUMNS})
        )
    )
    defaulted_counts = (
        parsed.select(
            *aliased_columns(
                **{name: f"count_if({name} IS NULL)" for name in NUMERIC_COLUMNS}
            )
        )
        .first()
        .asDict()
    )
    logger.info("fields of %s that became 0: %s", path, defaulted_counts)
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in NUMERIC_COLUMNS)
    return LedgerDump(
        parsed.selectExpr("*", f"{null_count_expr} AS defaulted_fields").fillna(0),
        defaulted_counts,
    )
