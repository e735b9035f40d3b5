"""Streaming monitors for wear sessions, ingestion and stale sensors. Input is not deduplicated."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.time import date_of
from pulsegrid.operators.clean import coerce_readings
from pulsegrid.operators.episodes import condense_wear_spans, wear_sessions, wear_spans
from pulsegrid.operators.intake import (
    hourly_ingestion_stats,
    get_latest_deliveries,
    flag_stale_sensors,
)
from pulsegrid.schema import (
    DATA_TYPE,
    MEASURES,
    OPTIONAL_MEASURES,
    PARTICIPANT,
    READING_KEY,
    SERIES_KEY,
    TIME,
)
from pulsegrid.session import materialize
from pulsegrid.sources.storage import Manifest
from pulsegrid.sources.store import KeyedTable, week_partition
from pulsegrid.streaming.live_table import LiveTable


class LiveWearSessions(LiveTable):
    """Sessions of continuous wear. A late-arriving beat can merge existing sessions.

    ``session_window`` would need a watermark, and would sort each participant in one task. Instead,
    stored spans are split at midnight and merged on read, so a micro-batch only updates its own
    weekly partitions.
    """

    @cached_property
    def _spans(self) -> KeyedTable:
        key = (PARTICIPANT, "start_ms")
        partitioning = week_partition(date_of("start_ms"))
        manifest = Manifest(self.spark, self.folder)
        return KeyedTable(
            manifest, "wear_spans", key, PARTICIPANT, partitioning, self.buckets
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        beats = coerce_readings(stream).where(self.sensors.beats.recorded())
        return beats.select(*READING_KEY, self.sensors.beats.measure)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spans = wear_spans(batch, self.sensors.beats)
        self._spans.accumulate(spans, condense_wear_spans, batch_id)

    def read(self) -> DataFrame:
        return wear_sessions(self._spans.read())


class LiveHourlyIntake(LiveTable):
    """Ingestion volume and fault counts per data type and event-time hour."""

    _KEY = (DATA_TYPE, "hour_start")

    @cached_property
    def _hours(self) -> KeyedTable:
        partitioning = week_partition(date_of("unix_millis(hour_start)"))
        manifest = Manifest(self.spark, self.folder)
        return KeyedTable(
            manifest, "hourly_intake", self._KEY, DATA_TYPE, partitioning, 1
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        input_columns = (DATA_TYPE, TIME, "timezone", *MEASURES, *OPTIONAL_MEASURES)
        return stream.select([name for name in input_columns if name in stream.columns])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.accumulate(
            materialize(hourly_ingestion_stats(batch), "hours"), self._add_up, batch_id
        )

    def _add_up(self, hourly_stats: DataFrame) -> DataFrame:
        count_columns = hourly_stats.drop(*self._KEY).columns
        return hourly_stats.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class LiveSilentSensors(LiveTable):
    """Latest delivery per participant and sensor, with one row of streaming state per key."""

    output_mode = "update"

    @cached_property
    def _deliveries(self) -> KeyedTable:
        manifest = Manifest(self.spark, self.folder)
        return KeyedTable(
            manifest, "last_deliveries", SERIES_KEY, PARTICIPANT, buckets=self.buckets
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_deliveries(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch, "deliveries")
        self._deliveries.replace(updates.select(*SERIES_KEY), updates)

    def read(self) -> DataFrame:
        return flag_stale_sensors(self._deliveries.read())
