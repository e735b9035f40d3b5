"""Parquet tables with atomic, partition-level updates.

An update writes a new folder, then commits each partition's list of folders to a `Manifest`.
A failure before the commit leaves the table unchanged, and readers never see a partial update.
Appended rows form a new *layer* of their partitions, so the write cost depends only on the new
data; periodic compaction merges the layers. Files are never deleted.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsegrid.errors import InvalidInputError
from pulsegrid.functions.sql import alias_columns
from pulsegrid.functions.time import DAY_MS, bucket
from pulsegrid.operators.combine import (
    semi_join,
    anti_join,
    split_by_time_overlap,
    union_by_name,
)
from pulsegrid.operators.parcels import repartition_for_write
from pulsegrid.schema import PARTICIPANT, SERIES_KEY, TIME
from pulsegrid.session import COMPACT_PARQUET_OPTIONS, tuned_for_readings
from pulsegrid.sources.storage import Manifest

# Enough for a few thousand participants. Aim for about one file per bucket per week.
DEFAULT_BUCKETS = 4
# An append triggers compaction of any partition with more layers than this.
MAX_LAYERS = 8

# Weeks ten years apart share a partition, which bounds the partition count even with bad timestamps.
_WEEK_PARTITIONS = 522
_NULL_DATE_PARTITION = -1
_PART, _LAYER = "_store_part", "_store_layer"


@dataclass
class _TableLayout:
    """A table's schema, and the folders that hold the ``layers`` of each partition, oldest first.

    The ``overlaid`` partitions are merged on read: a row supersedes same-key rows in older layers.
    """

    buckets: int
    schema: dict = field(default_factory=StructType().jsonValue)
    layers: dict[str, list[str]] = field(default_factory=dict)
    overlaid: list[str] = field(default_factory=list)
    n_writes: int = 0
    batch_id: int | None = None


def week_partition(date: Column) -> Column:
    """Return the weekly partition ID for a date. Null dates get a dedicated partition."""
    week = pmod(floor(unix_date(date) / 7), lit(_WEEK_PARTITIONS))
    return coalesce(week, lit(_NULL_DATE_PARTITION))


class KeyedTable:
    """The table ``name`` in a manifest's folder, with one row per ``key``.

    It is partitioned by ``period``, an integer expression of key columns with bounded cardinality,
    and within each period by a hash of the column ``bucket_by``. The number of ``buckets`` is
    fixed by the first write. Any write may add columns, but existing columns keep their types.
    """

    def __init__(
        self,
        manifest: Manifest,
        name: str,
        key: Sequence[str],
        bucket_by: str,
        period: Column | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._manifest = manifest
        self._entry = f"tables/{name}"
        self.key = key
        self._data = manifest.folder / name
        self._holds_readings = {PARTICIPANT, TIME} <= set(key)
        self.buckets = self._layout().buckets if self.exists() else buckets
        self._bucket = pmod(xxhash64(bucket_by), lit(self.buckets))
        self.partition = (
            self._bucket if period is None else period * self.buckets + self._bucket
        )

    def exists(self) -> bool:
        """Return whether the table has had at least one completed write."""
        return self._manifest.get(self._entry) is not None

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows or keys in ``df`` map to."""
        return {str(row[0]) for row in df.select(self.partition).distinct().collect()}

    def buckets_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions, in any period, that share a bucket with a row of ``df``."""
        bucket_ids = {row[0] for row in df.select(self._bucket).distinct().collect()}
        return {
            part
            for part in self._layout().layers
            if int(part) % self.buckets in bucket_ids
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later updates.

        For readings, only time ranges where layers overlap are shuffled to find superseded rows.
        """
        return union_by_name(self._visible(partitions))

    def append(
        self,
        df: DataFrame,
        upsert_partitions: Collection[str] = (),
        laid_out: bool = False,
    ) -> None:
        """Append rows as a new layer. Existing keys may recur only in ``upsert_partitions``.

        Set ``laid_out`` to skip the shuffle when each task already holds few `partition` values.
        """
        with self._manifest.atomic():
            self._write(df, overlaid=upsert_partitions, laid_out=laid_out)
            self.compact(MAX_LAYERS)

    def add_missing(self, df: DataFrame, laid_out: bool = False) -> None:
        """`append` only the rows whose key is not already in the table."""
        if self.exists():
            existing_keys = self.read(self.partitions_of(df)).select(*self.key)
            # Duplicate keys are rare, and checking for them first shuffles only the key columns.
            if not (
                laid_out and semi_join(df.select(*self.key), existing_keys).isEmpty()
            ):
                df, laid_out = anti_join(df, existing_keys), False
        self.append(df, laid_out=laid_out)

    def rewrite(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``."""
        self._write(df, emptied=partitions)

    def replace(self, match_keys: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``match_keys`` and insert ``df`` in their place."""
        if not self.exists():
            self.rewrite(df)
        elif partitions := self.partitions_of(match_keys):
            self.rewrite(
                union_by_name([anti_join(self.read(partitions), match_keys), df]),
                partitions,
            )

    def delete(
        self, match_keys: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Delete the rows that match ``match_keys`` from the given partitions (default: all).

        Remaining rows need no shuffle if ``match_keys`` is small or covers other time ranges.
        """
        has_time_key = {PARTICIPANT, TIME} <= set(match_keys.columns)
        candidates = self.read(partitions)
        if has_time_key:
            candidates, _ = split_by_time_overlap(candidates, match_keys)
        if affected_partitions := self.partitions_of(semi_join(candidates, match_keys)):
            df = self._read_laid_out(affected_partitions)
            if has_time_key:
                overlapping, non_overlapping = split_by_time_overlap(df, match_keys)
                remaining = union_by_name(
                    [non_overlapping, self._lay_out(anti_join(overlapping, match_keys))]
                )
            else:
                remaining = anti_join(df, match_keys)
            self._write(remaining, affected_partitions, laid_out=True)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows that match ``condition``. Remaining rows are copied without a shuffle."""
        if affected_partitions := self.partitions_of(self.read().where(condition)):
            remaining = self._read_laid_out(affected_partitions).where(
                ~condition.eqNullSafe(True)
            )
            self._write(remaining, affected_partitions, laid_out=True)

    def accumulate(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Merge a batch with the existing rows of its partitions using ``combine``.

        A replay of the last ``batch_id`` is ignored to avoid double counting.
        """
        if not self.exists():
            self._write(combine(df), batch_id=batch_id)
        elif self._layout().batch_id != batch_id:
            partitions = self.partitions_of(df)
            self._write(
                combine(union_by_name([self.read(partitions), df])),
                partitions,
                batch_id=batch_id,
            )

    def compact(self, max_layers: int = 1) -> None:
        """Merge the layers of each partition that has more than ``max_layers``."""
        layers = self._layout().layers
        if to_compact := [part for part in layers if len(layers[part]) > max_layers]:
            self._write(self.read(to_compact), to_compact, packed=self._holds_readings)

    def superseded_folders(self) -> list[str]:
        """List the folders the table no longer references. Delete them only while no job runs."""
        layers = self._layout().layers if self.exists() else {}
        in_use = {
            f"{folder}/{_PART}={part}" for part in layers for folder in layers[part]
        }
        return [
            f"{self._data.uri}/{folder}/{name}"
            for folder in self._data.names()
            for name in (self._data / folder).names()
            if name != "_SUCCESS" and f"{folder}/{name}" not in in_use
        ]

    def _layout(self) -> _TableLayout:
        if (entry := self._manifest.get(self._entry)) is None:
            raise InvalidInputError(f"Nothing has been stored in {self._data.uri} yet")
        return _TableLayout(**entry)

    def _visible(self, partitions: Collection[str] | None) -> list[DataFrame]:
        """Return the current rows: first those scanned directly, then any that need a shuffle."""
        layout = self._layout()
        selected = (
            layout.layers.keys()
            if partitions is None
            else layout.layers.keys() & partitions
        )
        df = self._scan(layout, selected - set(layout.overlaid))
        if overlaid := selected & set(layout.overlaid):
            candidates = self._scan(layout, overlaid)
            newer = self._scan(layout, overlaid, first_layer=1)
            if self._holds_readings:
                overlaps = self._overlaps(candidates)
                candidates, non_overlapping = split_by_time_overlap(
                    candidates, overlaps
                )
                newer, _ = split_by_time_overlap(newer, overlaps)
                df = df.union(non_overlapping)
            same_key = [expr(f"own.`{name}` <=> newer.`{name}`") for name in self.key]
            is_superseded = [*same_key, expr(f"own.{_LAYER} < newer.{_LAYER}")]
            latest = candidates.alias("own").join(
                newer.alias("newer"), is_superseded, "left_anti"
            )
            return [df.drop(_LAYER), latest.drop(_LAYER)]
        return [df.drop(_LAYER)]

    def _overlaps(self, readings: DataFrame) -> DataFrame:
        """Return the time bounds within which layers can share a key, per sensor and participant-day.

        A duplicate key must fall between the second-earliest layer start and the second-latest
        layer end, inclusive.
        """
        day_key = [*(name for name in SERIES_KEY if name in self.key), "_day"]
        overlap_aggs = alias_columns(
            n_layers="count(*)",
            first_ms="get(sort_array(collect_list(first_ms)), 1)",
            last_ms="get(sort_array(collect_list(last_ms), false), 1)",
        )
        return (
            readings.withColumn("_day", bucket(TIME, DAY_MS))
            .groupBy(*day_key, _LAYER)
            .agg(*alias_columns(first_ms=f"min({TIME})", last_ms=f"max({TIME})"))
            .groupBy(*day_key)
            .agg(*overlap_aggs)
            .where("n_layers > 1 AND (_day IS NULL OR first_ms <= last_ms)")
            .select(PARTICIPANT, explode(array("first_ms", "last_ms")).alias(TIME))
        )

    def _read_laid_out(self, partitions: Collection[str]) -> DataFrame:
        """Like `read`, but clustered so that each task holds rows from few table partitions."""
        unshuffled, *shuffled = self._visible(partitions)
        return union_by_name([unshuffled, *map(self._lay_out, shuffled)])

    def _lay_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PART, self.partition).hint("rebalance", _PART).drop(_PART)

    def _scan(
        self, layout: _TableLayout, partitions: Iterable[str], first_layer: int = 0
    ) -> DataFrame:
        spark = self._manifest.spark
        schema = StructType.fromJson(layout.schema).add(_LAYER, "long")
        paths = [
            f"{self._data.uri}/{folder}/{_PART}={part}"
            for part in partitions
            for folder in layout.layers[part][first_layer:]
        ]
        if paths:
            return spark.read.schema(schema).parquet(*paths)
        return (
            spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")
        )

    def _write(
        self,
        df: DataFrame,
        emptied: Collection[str] | None = (),
        overlaid: Collection[str] = (),
        batch_id: int | None = None,
        packed: bool = False,
        laid_out: bool = False,
    ) -> None:
        """Write a new layer, overwriting the ``emptied`` partitions (all partitions if None)."""
        layout = self._layout() if self.exists() else _TableLayout(self.buckets)
        fields = {}
        for column in (*StructType.fromJson(layout.schema), *df.schema.toNullable()):
            fields.setdefault(column.name.lower(), column)
        schema = StructType(list(fields.values()))
        layer_id = layout.n_writes + 1
        folder = f"{layer_id}-{uuid.uuid4().hex}"
        metadata_cols = {_PART: self.partition, _LAYER: lit(layer_id).cast("long")}
        df = df.to(schema).withColumns(metadata_cols)
        if packed:
            df = repartition_for_write(df, _PART, self.key)
        else:
            df = df if laid_out else df.hint("rebalance", _PART)
            df = df.sortWithinPartitions(_PART, *self.key)
        # A streaming micro-batch has its own session, so tune both.
        with tuned_for_readings(self._manifest.spark), tuned_for_readings(
            df.sparkSession
        ):
            writer = df.write.options(**COMPACT_PARQUET_OPTIONS)
            writer.parquet(f"{self._data.uri}/{folder}", partitionBy=_PART)
        split_names = (name.partition("=") for name in (self._data / folder).names())
        written = [part for column, _, part in split_names if column == _PART]
        retained = set() if emptied is None else layout.layers.keys() - emptied
        layers = {part: layout.layers[part] for part in retained}
        layout.layers = layers | {
            part: [*layers.get(part, ()), folder] for part in written
        }
        layout.overlaid = sorted(retained & {*layout.overlaid, *overlaid})
        layout.schema, layout.batch_id = schema.jsonValue(), batch_id
        layout.n_writes += bool(written)
        self._manifest.put(self._entry, asdict(layout))
