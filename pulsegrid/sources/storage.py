"""Folder operations and small metadata files on the session's Hadoop file systems."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path that is resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @cached_property
    def uri(self) -> str:
        """The absolute path with its scheme, not percent-encoded."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_temporary_folder(self, name: str) -> tuple[str, Callable[[], None]]:
        """Create a temporary subfolder that is deleted when the application exits.

        Returns its path and a cleanup function that deletes it earlier.
        """
        temp_folder = self / f"{name}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_folder._path)
        self._files.deleteOnExit(temp_folder._path)

        def cleanup() -> None:
            self._files.cancelDeleteOnExit(temp_folder._path)
            self._files.delete(temp_folder._path, True)

        return temp_folder.uri, cleanup

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_text(self, chunks: Iterable[str]) -> None:
        """Write the text chunks to this file in order, overwriting any existing content."""
        stream = self._files.create(self._path, True)
        try:
            for chunk in chunks:
                stream.write(chunk.encode())
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Create this JSON file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another run has already written {self.uri}")


class Journal:
    """An append-only log of versioned JSON records in a folder. The latest is the current state."""

    def __init__(self, folder: Location):
        self._folder = folder
        records = [name for name in folder.names() if name.endswith(".json")]
        self._last_seen = int(records[-1].removesuffix(".json")) if records else 0

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the journal is empty."""
        version = self._last_seen
        while self._record(version + 1).exists():
            version += 1
        self._last_seen = version
        return version

    def read(self, version: int) -> Any:
        """Read the record with the given version."""
        return self._record(version).read_json()

    def write(self, version: int, record: Any) -> None:
        """Append a record, failing if the version already exists."""
        self._record(version).publish_json(record)

    def _record(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"


class Manifest:
    """JSON key-value metadata for a folder, stored in a `Journal` inside that folder.

    Values must not be mutated in place. If two runs update a manifest concurrently, the second
    to commit fails and none of its changes are applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._journal = Journal(self.folder / "manifest")
        self._number = 0
        self._values = {}
        self._is_changing = False

    def get(self, name: str, default: Any = None) -> Any:
        """Return the latest value for ``name``, or ``default`` if it is not set."""
        return self._latest().get(name, default)

    def put(self, name: str, value: Any) -> None:
        """Set a value, committing immediately or when the enclosing `atomic` block exits."""
        with self.atomic():
            self._values[name] = value

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit all changes atomically when the outermost block exits, or roll back if it fails.

        Uncommitted changes are visible only through this object, which the block's threads may share.
        """
        if self._is_changing:
            yield
            return
        snapshot = self._latest()
        self._values, self._is_changing = dict(snapshot), True
        try:
            yield
            if self._values != snapshot:
                self._journal.write(self._number + 1, self._values)
        finally:
            self._values, self._is_changing = snapshot, False

    def _latest(self) -> dict[str, Any]:
        if (
            not self._is_changing
            and (version := self._journal.last_number()) > self._number
        ):
            self._values, self._number = self._journal.read(version), version
        return self._values
