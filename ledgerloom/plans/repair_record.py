"""A journal of a repair's decisions, committed atomically with its changes.

A rerun that simply audited again would see the repaired tables and might reach different decisions. The journal is
therefore part of the repair's commit and stays *open* until the repair has reported. A run that finds an open journal
only produces the report.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from ledgerloom.sources.folders import generate_unique_name
from ledgerloom.sources.warehouse import WriteTransaction, Warehouse

_METADATA_FILE = "facts.json"


class RepairJournal:
    """The journal for a repair of the given ``kind``, stored under ``_repairs`` in the target."""

    def __init__(self, target: Warehouse, kind: str) -> None:
        self._root, self._kind = target.root, kind
        self._name = f"_repairs/{kind}/open"

    def exists(self) -> bool:
        return (self._root / self._name).exists()

    def open(
        self,
        write_txn: WriteTransaction,
        frames: Mapping[str, DataFrame],
        **metadata: Any,
    ) -> None:
        """Stage DataFrames and small metadata values as part of a commit."""
        folder = write_txn.commit.replacing(self._name)
        for name, df in frames.items():
            df.write.parquet((folder / name).path)
        (folder / _METADATA_FILE).write_text(json.dumps(metadata))

    def frame(self, name: str) -> DataFrame:
        return self._root.spark.read.parquet((self._root / self._name / name).path)

    def fact(self, name: str) -> Any:
        return json.loads((self._root / self._name / _METADATA_FILE).read_text())[name]

    def close(self) -> None:
        """Archive the journal under a timestamped name. This invalidates DataFrames previously read from it."""
        open_folder, self._name = (
            self._root / self._name,
            f"_repairs/{self._kind}/{generate_unique_name()}",
        )
        open_folder.move_to(self._root / self._name)
