"""Atomic multi-table commits.

All files of a commit are written to a staging folder, and a single rename is the commit point. Applying the commit
then takes only renames, each performed at most once. If this is interrupted, the next writer of any of those tables
completes the remaining renames before it reads anything.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from ledgerloom.sources.folders import Location, StagedOutput, publishing

COMMITS_DIR = "_commits"

_MANIFEST_FILE = "_manifest.json"


class Commit:
    """A staging folder that mirrors the root's layout, and the operations to apply to its contents."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._added: list[str] = []
        self._replaced: list[str] = []
        self._announced: list[str] = []

    def adding(self, name: str) -> Location:
        """Return the staging location for files to append to the root's folder ``name``."""
        self._added.append(name)
        return self.folder / name

    def replacing(self, name: str) -> Location:
        """Return the staging location for data that overwrites ``name``. If nothing is written, ``name`` is removed."""
        self._replaced.append(name)
        return self.folder / name

    def announcing(self, name: str) -> Location:
        """Like ``adding``, but published last, so a reader that sees these files also sees the commit's other changes."""
        self._announced.append(name)
        return self.folder / name

    def seal(self) -> None:
        """Write the manifest, since the operations cannot be inferred from the folder once some have been applied."""
        replaced = [name for name in self._replaced if (self.folder / name).exists()]
        removed = sorted({*self._replaced} - {*replaced})
        manifest = {
            "added": self._added,
            "replaced": replaced,
            "withdrawn": removed,
            "announced": self._announced,
        }
        (self.folder / _MANIFEST_FILE).write_text(json.dumps(manifest))


@contextmanager
def committing(root: Location, tables: Collection[str]) -> Iterator[Commit]:
    """Stage changes to the named tables, and commit them if the context exits without an error."""
    recover_pending_commits(root, tables)
    with publishing(root) as staged_output:
        commit = Commit(staged_output.staging / "commit")
        commit_dir = root / COMMITS_DIR / "+".join(sorted(tables))
        yield commit
        commit.seal()
        commit.folder.move_to(commit_dir)
        _apply_commit(commit_dir, staged_output)
        commit_dir.move_to(commit.folder)


def recover_pending_commits(root: Location, tables: Collection[str]) -> None:
    """Finish applying commits left by an interrupted writer of any of these tables."""
    for name in (root / COMMITS_DIR).names():
        if set(name.split("+")) & set(tables):
            with publishing(root) as staged_output:
                _apply_commit(root / COMMITS_DIR / name, staged_output)
                staged_output.withdraw(f"{COMMITS_DIR}/{name}")


def _apply_commit(commit_dir: Location, staged_output: StagedOutput) -> None:
    def append_files(name: str) -> None:
        (staged_output.root / name).make_folder()
        _move_files(commit_dir / name, staged_output.root / name)

    manifest = json.loads((commit_dir / _MANIFEST_FILE).read_text())
    for name in manifest["added"]:
        append_files(name)
    for name in manifest["replaced"]:
        if (commit_dir / name).exists():
            staged_output.publish(name, commit_dir / name)
    for name in manifest["withdrawn"]:
        staged_output.withdraw(name)
    for name in manifest.get("announced", ()):
        append_files(name)


def _move_files(source: Location, destination: Location) -> None:
    """Recursively merge one folder into another. Spark file names are unique, so only folders can exist in both."""
    for name in source.names():
        if not name.startswith(("_", ".")):
            destination_path = destination / name
            if destination_path.exists():
                _move_files(source / name, destination_path)
            else:
                (source / name).move_to(destination_path)
