"""Helpers for simulating a mid-job crash and inspecting the files written."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsegrid.sources.storage import Journal


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at(owner: object = Journal, name: str = "write") -> Iterator[None]:
    """Inject and expect a crash at the given function; by default, after all files are written."""

    def raise_crash(*_):
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, raise_crash)
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def count_rows_on_disk(folder: Path) -> int:
    """Count rows in all Parquet part files under a folder, including files no table references."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )
