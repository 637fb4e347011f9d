"""Fault injection helpers that simulate a job crashing mid-write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from ledgerloom.sources.folders import Location


@contextmanager
def stopped_at_rename(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Fail before the first rename whose destination matches `is_fatal`, and assert that the `with` body raises."""
    original_move_to = Location.move_to

    def move_or_raise(source: Location, destination: Location) -> None:
        if is_fatal(destination.path):
            raise RuntimeError("made to stop")
        original_move_to(source, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to stop"
    ):
        patch.setattr(Location, "move_to", move_or_raise)
        yield


def renames_into(table_dir: str) -> Callable[[str], bool]:
    """Return a predicate that matches rename destinations inside the given target table directory."""
    return lambda path: f"/target/{table_dir}/" in path
