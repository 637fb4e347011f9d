"""Store records in seekable Zstandard files (bundles) that support random access by record id.

Records are grouped into independently compressed frames. Each bundle ends with a seek table in the Zstandard
seekable format, which standard decompressors skip. The folder's ``index`` Parquet table maps each ``record_id``
to its ``bundle``, its ``frame``, and its ``offset`` and ``length`` in the decompressed frame.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.task_files import create_output_folder, open_file, write_file
from ledgerloom.llm.workers import blocks, ship_library
from ledgerloom.operators.joins import repartition_evenly
from ledgerloom.sources.folders import Location

FRAME_BYTES = 512 << 10
FRAMES_PER_BUNDLE = 256
FRAMES_PER_READ = 16

# Magic numbers for the skippable frame that holds the seek table, and for the seek table footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_UINT32_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


def write_bundles(
    records_df: DataFrame, folder: str, suffix: str, frame_bytes: int = FRAME_BYTES
) -> None:
    """Write each binary ``record`` to a new folder, indexed by ``record_id``. Records never span frames."""
    root = Location(records_df.sparkSession, folder)
    uri = create_output_folder(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (key.as_py(), record.as_py())
            for batch in batches
            for key, record in zip(*batch.columns)
        )
        frames = blocks(rows, frame_bytes, size=lambda row: len(row[1]))
        for bundle_id, first_frame in enumerate(frames):
            index: list[dict] = []
            chunks = _serialize_bundle(
                chain([first_frame], islice(frames, FRAMES_PER_BUNDLE - 1)), index
            )
            name = write_file(
                uri,
                f"bundle-{TaskContext.get().partitionId():06d}-{bundle_id:04d}",
                suffix,
                chunks,
            )
            yield pa.RecordBatch.from_pylist(index).append_column(
                "bundle", pa.repeat(name, len(index))
            )

    ship_library(records_df.sparkSession)
    schema = "record_id string, frame long, offset long, length long, bundle string"
    records_df.select("record_id", "record").mapInArrow(
        write_partition, schema
    ).write.parquet((root / "index").path)


def read_bundles(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read every ``record``, or those whose ``record_id`` is in ``record_ids_df``. Only their frames are read."""
    root = Location(spark, folder)
    uri = root.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(f"{uri}/{bundle}") as file:
                offsets = read_frame_offsets(file)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    data = decompressor.decompress(
                        file.read_at(
                            offsets[frame + 1] - offsets[frame], offsets[frame]
                        )
                    )
                    records = [
                        data[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    ]
                    yield pa.record_batch({"record": records})

    ship_library(spark)
    index_df = spark.read.parquet((root / "index").path)
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
    entries_df = index_df.selectExpr(
        "bundle", "frame", "offset", "length", f"frame DIV {FRAMES_PER_READ} AS stretch"
    )
    sorted_df = repartition_evenly(
        entries_df, ["bundle", "stretch"]
    ).sortWithinPartitions("bundle", "frame", "offset")
    return sorted_df.drop("stretch").mapInArrow(read_partition, "record binary")


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Read a bundle's seek table and return each frame's starting byte offset, then the final end offset."""
    table_end = file.size() - _FOOTER.size
    num_frames, descriptor, magic = _FOOTER.unpack(
        file.read_at(_FOOTER.size, table_end)
    )
    if magic != SEEKABLE_MAGIC or descriptor:
        raise ValueError("the bundle does not end with a plain seek table")
    seek_table = file.read_at(
        num_frames * _UINT32_PAIR.size, table_end - num_frames * _UINT32_PAIR.size
    )
    return lengths_to_offsets(np.frombuffer(seek_table, "<u4")[::2]).tolist()


def _serialize_bundle(
    frames: Iterable[list[tuple[str, bytes]]], index: list[dict]
) -> Iterator[bytes]:
    """Yield the compressed frames followed by the seek table, appending each record's location to ``index``."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    seek_table = []
    for frame_id, frame in enumerate(frames):
        offset = 0
        for record_id, record in frame:
            index.append(
                {
                    "record_id": record_id,
                    "frame": frame_id,
                    "offset": offset,
                    "length": len(record),
                }
            )
            offset += len(record)
        compressed = compressor.compress(b"".join(record for _, record in frame))
        seek_table.append(_UINT32_PAIR.pack(len(compressed), offset))
        yield compressed
    payload = b"".join(seek_table) + _FOOTER.pack(len(seek_table), 0, SEEKABLE_MAGIC)
    yield _UINT32_PAIR.pack(SKIPPABLE_MAGIC, len(payload)) + payload
