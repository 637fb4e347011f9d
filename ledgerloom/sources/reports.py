"""Write reports as CSV, JSON Lines or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DecimalType, StructField

from ledgerloom.functions.amounts import format_amount
from ledgerloom.sources.folders import Location, publishing

# Use RFC 4180 quoting and preserve whitespace so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "csv": CSV_DIALECT,
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}


def write_rows(df: DataFrame, output_dir: Location, file_format: str) -> None:
    """Write a DataFrame to ``output_dir``, which must not already exist."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"the format must be one of {', '.join(FORMAT_OPTIONS)}")
    if file_format == "csv":
        df = df.selectExpr(
            *(f"{_to_csv_expr(field)} AS {field.name}" for field in df.schema)
        )
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(
        output_dir.path
    )


def write_report(df: DataFrame, output_dir: str, name: str, file_format: str) -> str:
    """Publish a DataFrame to the subdirectory ``name``, replacing any existing report, and return its path."""
    with publishing(Location(df.sparkSession, output_dir)) as output:
        write_rows(df, output.staging / name, file_format)
        output.publish(name)
    return (output.root / name).path


def _to_csv_expr(field: StructField) -> str:
    if isinstance(field.dataType, DecimalType):
        return format_amount(field.name)
    return (
        f"to_json({field.name})"
        if isinstance(field.dataType, ArrayType)
        else field.name
    )
