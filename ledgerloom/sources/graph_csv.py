"""The CSV files that a graph loader takes: ``block_month=YYYYMM/<file set>/*.csv``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import format_amount
from ledgerloom.functions.ranges import MonthRange
from ledgerloom.operators.frames import empty_frame
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import Location, publishing
from ledgerloom.sources.reports import CSV_DIALECT
from ledgerloom.sources.tables import (
    INPUT_EDGES,
    INT,
    OUTPUT_EDGES,
    TEXT,
    TX_VERTICES,
    Table,
    struct,
)

# Header names that the graph loader expects for the key columns.
KEY_HEADERS = {"vid": ":VID", "src": ":SRC", "dst": ":DST", "edge_rank": ":RANK"}

# Fields may contain line breaks, so files are not splittable. Cap their size so that one task can read a whole file.
RECORDS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FileSet:
    """The CSV files for one graph table within a monthly partition."""

    name: str
    table: Table

    @property
    def headings(self) -> list[str]:
        return [KEY_HEADERS.get(column, column) for column in self.table.columns]

    def write(self, df: DataFrame, output_dir: Location) -> None:
        """Write records to a new directory, partitioned by ``block_month``."""
        select_exprs = [
            format_amount(column) if column == "value" else column
            for column in self.table.columns
        ]
        export_df = df.selectExpr(*select_exprs, "block_month").toDF(
            *self.headings, "block_month"
        )
        writer = export_df.hint("rebalance", "block_month").write.partitionBy(
            "block_month"
        )
        writer.options(**CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE).csv(
            output_dir.path
        )


VERTEX_FILES = FileSet("tx_vertices", TX_VERTICES)
INPUT_EDGE_FILES = FileSet("input_to_tx_edges", INPUT_EDGES)
OUTPUT_EDGE_FILES = FileSet("tx_to_output_edges", OUTPUT_EDGES)
FILE_SETS = (VERTEX_FILES, INPUT_EDGE_FILES, OUTPUT_EDGE_FILES)


class CsvExportStore:
    """A CSV export directory with one partition per exported month."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, str(root))

    def months(self) -> list[int]:
        """Return the months that have a partition directory."""
        return self.root.partitions("block_month")

    def write(
        self, dfs: Mapping[FileSet, DataFrame], months: MonthRange | None = None
    ) -> None:
        """Overwrite the partitions for the given months (default: all). Each DataFrame must have ``block_month``.

        Every month gets all three file sets; an empty set is written as a header-only file.
        """
        with publishing(self.root) as output:
            staging_dir = output.staging
            run_concurrently(
                self.spark,
                lambda file_set: file_set.write(
                    dfs[file_set], staging_dir / file_set.name
                ),
                FILE_SETS,
            )
            staged_months = {
                file_set: (staging_dir / file_set.name).partitions("block_month")
                for file_set in FILE_SETS
            }
            for month in months or sorted(
                set(self.months()).union(*staged_months.values())
            ):
                partition = f"block_month={month}"
                for file_set in FILE_SETS:
                    target_dir = staging_dir / partition / file_set.name
                    if month in staged_months[file_set]:
                        (staging_dir / file_set.name / partition).move_to(target_dir)
                    else:
                        (target_dir / "part-00000.csv").write_text(
                            ",".join(file_set.headings) + "\n"
                        )
                output.publish(partition)

    def read(
        self, file_set: FileSet, months: MonthRange | None = None, as_text: bool = False
    ) -> DataFrame:
        """Read the given months (default: all) with the table's schema plus ``block_month``.

        If ``as_text`` is set, the table's columns are read as strings. The read fails on a month that was
        not exported, a mismatched header or a malformed record.
        """
        data_types = [
            TEXT if as_text else field.dataType for field in file_set.table.schema
        ]
        schema = struct(**dict(zip(file_set.headings, data_types)), block_month=INT)
        paths = [
            (self.root / f"block_month={month}/{file_set.name}").path
            for month in months or self.months()
        ]
        reader = self.spark.read.schema(schema).options(
            **CSV_DIALECT,
            multiLine="true",
            mode="FAILFAST",
            enforceSchema="false",
            basePath=self.root.path,
        )
        df = reader.csv(paths) if paths else empty_frame(self.spark, schema)
        # Exported strings are never null, but the CSV reader cannot distinguish an empty field from a missing one.
        return df.toDF(*file_set.table.columns, "block_month").fillna("")
