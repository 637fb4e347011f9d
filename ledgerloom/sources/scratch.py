"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.folders import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# By default Parquet buffers 100 rows before checking the page size, and one nested block can be many megabytes.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "4"}

_ACTIVE_SCRATCH_SCOPE: ContextVar[ScratchScope | None] = ContextVar(
    "adopter", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary directory under the shared checkpoint directory."""
    return TemporaryFolder(get_shared_folder(spark), prefix="ledgerloom-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    Like a checkpoint, this truncates the lineage. It also enables column pruning for each consumer and gives the
    planner accurate size statistics, so the result is broadcast only if it is actually small. The files are kept
    until the application exits, unless this is called inside ``ScratchScope.adopting``.
    """
    if scope := _ACTIVE_SCRATCH_SCOPE.get():
        return scope.write(rows)
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits, for example after one micro-batch."""
    with create_scratch_folder(rows.sparkSession) as folder:
        yield _write_and_read(rows, folder)


class ScratchScope:
    """Tracks the intermediate results of a multi-step computation and deletes them when the context exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._folders)

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and register its files with this scope for cleanup."""
        with ExitStack() as cleanup_stack:
            folder = cleanup_stack.enter_context(
                create_scratch_folder(rows.sparkSession)
            )
            materialized_df = _write_and_read(rows, folder)
            cleanup_stack.pop_all()
        self._folders[materialized_df] = folder
        return materialized_df

    @contextmanager
    def adopting(self) -> Iterator[None]:
        """Route every ``materialize`` call within the context to this scope, including calls in nested functions."""
        token = _ACTIVE_SCRATCH_SCOPE.set(self)
        try:
            yield
        finally:
            _ACTIVE_SCRATCH_SCOPE.reset(token)

    def release(self, *dfs: DataFrame) -> None:
        """Delete intermediate results early. Call this only after everything derived from them has been written."""
        for df in dfs:
            self._folders.pop(df).remove()

    def keep_only(self, retained_df: DataFrame) -> None:
        """Delete all intermediate results except ``retained_df``."""
        self.release(*(df for df in self._folders if df is not retained_df))


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    path = (folder / "rows").path
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
