"""Read and write binary files in a shared folder from Spark tasks.

A task may run twice or fail midway. Each file is therefore renamed to its final name only once complete, that name
includes a content hash, and readers use a Parquet manifest that Spark commits for one attempt of each task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyarrow import fs

from ledgerloom.sources.folders import Location


def create_output_folder(folder: Location) -> str:
    """Create a folder for task output and return its URI. Raises ``FileExistsError`` if it is not empty."""
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make_folder()
    return folder.uri


def write_file(folder_uri: str, stem: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Write the chunks to a single file and return its name."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    hasher = xxhash.xxh3_64()
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            hasher.update(chunk)
    file_name = f"{stem}-{hasher.hexdigest()}{suffix}"
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return file_name


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
