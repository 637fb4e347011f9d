"""Path utilities for any Hadoop-compatible file system, and rename-based commits of staged output."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a directory name that is unique across runs and sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Location:
    """A file or directory path, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, suitable for comparing locations."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def partitions(self, column: str) -> list[int]:
        """Return the integer values of the ``column=N`` partition directories in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if the file already exists."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._files.open(self._handle)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, destination: Location) -> None:
        """Rename this path to ``destination``, which must not already exist."""
        if destination.exists():
            raise FileExistsError(destination.path)
        self._files.mkdirs(destination._handle.getParent())
        if not self._files.rename(self._handle, destination._handle):
            raise OSError(f"could not rename {self.path} to {destination.path}")


class TemporaryFolder(Location):
    """A temporary directory created by this run. The library never deletes any other kind of directory.

    It is deleted when its ``with`` block exits or, if not used as a context manager, when the application exits.
    """

    def __init__(self, parent: Location, prefix: str = "") -> None:
        super().__init__(
            parent.spark, (parent / (prefix + generate_unique_name())).path
        )
        self.make_folder()
        self._files.deleteOnExit(self._handle)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self._files.delete(self._handle, True)


@contextmanager
def publishing(root: Location) -> Iterator[StagedOutput]:
    """Open a staging area under ``root``. Any output not published when the context exits is discarded."""
    with TemporaryFolder(root / "_staging") as staging_dir:
        yield StagedOutput(
            root, staging_dir, archive=root / "_replaced" / generate_unique_name()
        )


@dataclass(frozen=True)
class StagedOutput:
    """Output that is written to a staging directory and renamed into the root directory once complete.

    Readers never see a partial write, and a job can read the same table it overwrites. Replaced data is
    moved to the archive rather than deleted; cleaning it up is left to the data owner.
    """

    root: Location
    staging: Location
    archive: Location

    def withdraw(self, name: str) -> None:
        """Move ``name`` from the root to the archive, if it exists."""
        self._swap(name, None)

    def publish(self, name: str, staged_path: Location | None = None) -> None:
        """Replace ``name`` with the staged output, which defaults to the same name in the staging directory.

        If nothing was staged, the existing output is archived without a replacement.
        """
        staged_path = staged_path or self.staging / name
        self._swap(name, staged_path if staged_path.exists() else None)

    def _swap(self, name: str, replacement: Location | None) -> None:
        """Replace ``name``, holding the old data at a fixed backup path so that a crash mid-swap loses nothing."""
        target = self.root / name
        backup = _outgoing_location(self.root, name)
        if target.exists():
            if backup.exists():
                backup.move_to(self.archive / f"{name}.earlier")
            target.move_to(backup)
        if replacement:
            replacement.move_to(target)
        if backup.exists():
            backup.move_to(self.archive / name)


def published(root: Location, name: str) -> Location:
    """Return the path to read ``name`` from, falling back to its backup path if a swap was interrupted."""
    target = root / name
    if target.exists():
        return target
    backup = _outgoing_location(root, name)
    return backup if backup.exists() else target


def get_or_init_setting(
    root: Location, name: str, default_factory: Callable[[], Any]
) -> Any:
    """Return a setting stored as JSON under ``root``. The first run initializes it and all later runs reuse it."""
    if not (root / name).exists():
        with publishing(root) as output:
            (output.staging / name).write_text(json.dumps(default_factory()))
            output.publish(name)
    return json.loads((root / name).read_text())


def _outgoing_location(root: Location, name: str) -> Location:
    return root / "_outgoing" / name
