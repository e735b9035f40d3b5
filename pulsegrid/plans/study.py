"""Manage a study's stored tables and the metadata that applies to all later runs."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsegrid.errors import InvalidInputError
from pulsegrid.functions.time import date_of
from pulsegrid.operators.clean import sanitize_names
from pulsegrid.operators.combine import anti_join
from pulsegrid.schema import (
    DATA_TYPE,
    DAY_KEY,
    LOAD_ORDER,
    LOCAL_COLUMNS,
    NIGHT_KEY,
    PARTICIPANT,
    TIME,
)
from pulsegrid.sensors import Sensor, Sensors
from pulsegrid.session import run_concurrently, scratch_scope
from pulsegrid.sources.storage import Manifest
from pulsegrid.sources.store import DEFAULT_BUCKETS, KeyedTable, week_partition

_OBSERVATION_KEY = (DATA_TYPE, PARTICIPANT, TIME)

# Key columns of each supported table. Derived tables are computed from the observations.
_LOADED_KEYS = {
    "observations": _OBSERVATION_KEY,
    "spare_copies": (*_OBSERVATION_KEY, *LOAD_ORDER),
    "readings": (*_OBSERVATION_KEY, *LOAD_ORDER),
    "source_files": (PARTICIPANT, "source_path"),
    "withdrawn_participants": (PARTICIPANT,),
}
_DERIVED_KEYS = {
    "daily_all": DAY_KEY,
    "daily_all_simple": DAY_KEY,
    "daily_beats": DAY_KEY,
    "record_ends": (PARTICIPANT,),
    "state_runs": (*NIGHT_KEY, "start"),
    "period_summary": (PARTICIPANT, "period_id"),
    "daily_state_summary": (*NIGHT_KEY, "state"),
}
_TABLE_KEYS = _LOADED_KEYS | _DERIVED_KEYS


class Study:
    """A folder of study tables, partitioned by week and into ``buckets`` by participant.

    ``observations`` holds the first copy of each reading, plus UTC and local time columns if
    ``with_times`` is set. ``spare_copies`` holds duplicates from other downloads, so a retraction
    does not need to reread the exports. ``source_files`` lists every file seen. Settings are fixed
    when the study is created, except for ``sensors``, which can be overridden at any time.

    All tables and metadata share one manifest, so they are committed atomically. Only one run may
    update a study at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sensors: Sensors | None = None,
        buckets: int = DEFAULT_BUCKETS,
        with_times: bool = False,
    ):
        if not folder:
            raise ValueError("No folder was given for the study's tables")
        self.spark = spark
        self.manifest = Manifest(spark, folder)
        saved_sensors = self.manifest.get("sensors", {})
        self.sensors = sensors or Sensors(
            **{role: Sensor(**saved_sensors[role]) for role in saved_sensors}
        )
        self.observations = self._open("observations", buckets)
        if self.observations.exists():
            with_times = set(LOCAL_COLUMNS) <= set(self.observations.read(()).columns)
        self.with_times = with_times

    def table(self, name: str) -> KeyedTable:
        """Return a handle to the named table, which may not exist yet."""
        return self._open(name, self.observations.buckets)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        return [name for name in _TABLE_KEYS if self.table(name).exists()]

    def derived_table_names(self) -> list[str]:
        """Return the names of existing tables derived solely from the observations."""
        return [name for name in self.table_names() if name in _DERIVED_KEYS]

    @contextmanager
    def update(self) -> Iterator[None]:
        """Commit all changes in the block atomically and release its scratch space on exit."""
        with scratch_scope(), self.manifest.atomic():
            yield

    def remember_sensors(self) -> None:
        """Save the current sensor configuration as the default for later runs."""
        self.manifest.put("sensors", asdict(self.sensors))

    def compact(self) -> None:
        """Compact the small files of every table without changing any rows."""
        if not (names := self.table_names()):
            raise InvalidInputError(f"There is no study in {self.manifest.folder.uri}")
        with self.update():
            run_concurrently(self.spark, *(self.table(name).compact for name in names))

    def superseded_folders(self) -> list[str]:
        """List folders that no table references. Delete them only while no job is running."""
        return [
            folder
            for name in _TABLE_KEYS
            for folder in self.table(name).superseded_folders()
        ]

    @property
    def columns(self) -> dict[str, str]:
        """The mapping from source column names in downloads to stored column names."""
        return self.manifest.get("columns", {})

    def name_columns(
        self, names: Iterable[str], reserved: Iterable[str]
    ) -> dict[str, str]:
        """Permanently map new source names to unique, valid column names and return `columns`."""
        mapping = self.columns
        new_names = sorted(set(names) - mapping.keys())
        sanitized_names = sanitize_names(new_names, [*reserved, *mapping.values()])
        self.manifest.put("columns", mapping | dict(zip(new_names, sanitized_names)))
        return self.columns

    @property
    def retracted_downloads(self) -> list[str]:
        """The downloads that were retracted and are excluded from all future loads."""
        return self.manifest.get("retracted_downloads", [])

    def refuse_download(self, batch_folder: str) -> None:
        """Add a download to `retracted_downloads`."""
        self.manifest.put(
            "retracted_downloads", sorted({*self.retracted_downloads, batch_folder})
        )

    @property
    def sealed_downloads(self) -> list[str]:
        """The downloads marked as complete, which are no longer scanned for new files."""
        return self.manifest.get("sealed_downloads", [])

    def set_sealed(self, batch_folder: str, is_sealed: bool) -> None:
        """Add a download to `sealed_downloads`, or remove it if ``is_sealed`` is false."""
        names = set(self.sealed_downloads)
        names = names | {batch_folder} if is_sealed else names - {batch_folder}
        self.manifest.put("sealed_downloads", sorted(names))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Filter out rows from retracted downloads and withdrawn participants."""
        df = df.where(~col("batch_folder").isin(self.retracted_downloads))
        withdrawn = self.table("withdrawn_participants")
        return (
            anti_join(df, withdrawn.read().select(PARTICIPANT))
            if withdrawn.exists()
            else df
        )

    def _open(self, name: str, buckets: int) -> KeyedTable:
        key, week_expr = _TABLE_KEYS[name], None
        if TIME in key:
            week_expr = week_partition(date_of(TIME))
        elif key[:2] in (DAY_KEY, NIGHT_KEY):
            week_expr = week_partition(col(key[1]))
        return KeyedTable(self.manifest, name, key, PARTICIPANT, week_expr, buckets)
