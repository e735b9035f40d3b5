"""Version history (SCD Type 2) of the main daily metrics, for reproducing past analyses.

``turn`` is a download's sequence number. A day's readings are aggregated only for the downloads
that change them, and each result is stored as one row with its validity range. The cost therefore
scales with the number of changes, regardless of how many downloads leave a day unchanged.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    lag,
    lead,
    lit,
    min_by,
    struct,
)

from pulsegrid.functions.frames import preceding_frame, running_count
from pulsegrid.functions.sql import alias_columns
from pulsegrid.functions.time import MINUTE_MS, date_of
from pulsegrid.operators.beats import wear_credit
from pulsegrid.operators.clean import coerce_readings, drop_missing, filter_by_sensors
from pulsegrid.operators.combine import null_safe_join, union_by_name
from pulsegrid.operators.daily import combine_daily, daily_features
from pulsegrid.operators.dedupe import LEAST_BEFORE, dedupe_within_downloads
from pulsegrid.operators.ordering import add_rank
from pulsegrid.operators.sequences import join_ranges
from pulsegrid.schema import (
    DAY_KEY,
    LOAD_ORDER,
    MEASURES,
    PARTICIPANT,
    READING_KEY,
    TIME,
    WEAR_MINUTES,
)
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import materialize

TRACKED_COLUMNS = (
    WEAR_MINUTES,
    "hrv_rmssd_24hr",
    "stress_mean_24hr",
    "steps_sumsteps_24hr",
    "hr_mean_24hr",
)


def daily_history(
    readings: Sequence[DataFrame],
    downloads: DataFrame,
    sensors: Sensors = SENSORS,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return one row per participant, date and ``version`` of the `TRACKED_COLUMNS` values.

    A version is valid from the download that introduced it (``valid_from``) until the download
    that changes a value by more than ``tolerance`` or removes the day (``valid_to``). If duplicates
    tie in load order, the earlier table in ``readings`` takes precedence. Rows from unknown
    downloads are ignored.
    """
    download_times = downloads.select("batch_folder", "downloaded_at")
    ranked_downloads = materialize(
        add_rank(download_times, ["downloaded_at", "batch_folder"], "turn"), "turns"
    )
    last_turn = ranked_downloads.count()
    states = day_states(
        _compute_validity_ranges(readings, ranked_downloads, last_turn),
        last_turn,
        sensors,
    )

    window = Window.partitionBy(*DAY_KEY).orderBy("since")

    def has_changed(name: str) -> Column:
        value = col(name)
        previous = lag(name).over(window)
        return coalesce(
            F.abs(value - previous) > tolerance, value.isNull() != previous.isNull()
        )

    is_inserted = ~lag("until").over(window).eqNullSafe(col("since") - 1)
    versions = (
        states.withColumn(
            "is_new", reduce(or_, map(has_changed, TRACKED_COLUMNS), is_inserted)
        )
        .withColumn("version", running_count(col("is_new"), window))
        .groupBy(*DAY_KEY, "version")
        .agg(
            *alias_columns(turn="min(since)", end_turn="max(until) + 1"),
            *(min_by(name, "since").alias(name) for name in TRACKED_COLUMNS),
        )
    )
    end_times = ranked_downloads.selectExpr(
        "turn AS end_turn", "downloaded_at AS valid_to"
    )
    return (
        versions.join(
            ranked_downloads.withColumnRenamed("downloaded_at", "valid_from"), "turn"
        )
        .join(end_times, "end_turn", "left")
        .select(
            *DAY_KEY,
            "version",
            "batch_folder",
            "valid_from",
            "valid_to",
            *TRACKED_COLUMNS,
        )
    )


def daily_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return a point-in-time snapshot of the daily metrics, using only a stored `daily_history`."""
    is_expired = coalesce(col("valid_to") <= as_of, lit(False))
    return history.where((col("valid_from") <= as_of) & ~is_expired).select(
        *DAY_KEY, *TRACKED_COLUMNS
    )


def _compute_validity_ranges(
    readings: Sequence[DataFrame], ranked_downloads: DataFrame, last_turn: int
) -> DataFrame:
    """Return the readings that survive deduplication as of at least one download.

    Each row is valid from ``first_turn`` to ``last_turn``, inclusive.
    """
    all_readings = union_by_name(
        coerce_readings(df).select(
            *READING_KEY, *MEASURES, *LOAD_ORDER, lit(i).alias("table")
        )
        for i, df in enumerate(readings)
    )
    matched = all_readings.join(
        ranked_downloads.select("batch_folder", "turn"), "batch_folder"
    )
    candidates = dedupe_within_downloads(matched, [*LOAD_ORDER, "table"], mark="turn")
    superseded_at = coalesce(LEAST_BEFORE, lit(last_turn + 1))
    versioned_readings = candidates.where(col("turn") < superseded_at).select(
        *READING_KEY,
        *MEASURES,
        date_of(TIME).alias("date"),
        col("turn").alias("first_turn"),
        (superseded_at - 1).alias("last_turn"),
    )
    return materialize(versioned_readings, "reigns", compact=True)


def day_states(reigns: DataFrame, last_turn: int, sensors: Sensors) -> DataFrame:
    """Compute `TRACKED_COLUMNS` per participant-day and download range (``since`` to ``until``).

    ``reigns`` holds the readings with their validity ranges.
    """
    next_change = lead("since", 1, last_turn + 1).over(
        Window.partitionBy(*DAY_KEY).orderBy("since")
    )
    changes = reigns.select(*DAY_KEY, col("first_turn").alias("since")).distinct()
    state_ranges = materialize(changes.withColumn("until", next_change - 1), "spans")
    # Give each day state a synthetic participant key so the daily aggregations can be reused.
    states = (
        null_safe_join(reigns, state_ranges, DAY_KEY, "inner")
        .where("since BETWEEN first_turn AND last_turn")
        .withColumn(PARTICIPANT, struct(*DAY_KEY, "since", "until"))
    )
    bound_aggs = alias_columns(
        first_ms=f"min({TIME})", open_ms=f"max_by(nvl2(bbi, {TIME}, NULL), {TIME})"
    )
    beat_bounds = (
        filter_by_sensors(states, sensors.beats).groupBy(*DAY_KEY).agg(*bound_aggs)
    )
    days = combine_daily([daily_features(states, sensors=sensors), beat_bounds])
    days = materialize(
        days.select(f"{PARTICIPANT}.*", *TRACKED_COLUMNS, "first_ms", "open_ms"),
        "states",
    )

    # The gap after a day's last beat ends on a later day, which is versioned independently.
    wear = col(WEAR_MINUTES) + wear_credit("next_ms - open_ms") / MINUTE_MS
    return join_ranges(days, _next_beat_history(days), DAY_KEY).withColumn(
        WEAR_MINUTES, wear
    )


def _next_beat_history(days: DataFrame) -> DataFrame:
    """Return ``next_ms``, a beat after each day, per download (``since``) that affects its wear.

    The next date's first beat can shorten the gap. Beats on later dates always reach the wear
    credit cap, so only the first of those to be downloaded matters.
    """
    beat_days = drop_missing(days, "first_ms").select(*DAY_KEY, "since", "first_ms")
    next_day_beats = beat_days.withColumn("date", date_sub("date", 1))
    later_days_window = preceding_frame(
        Window.partitionBy(PARTICIPANT).orderBy(desc("date"))
    )
    later_beats = (
        beat_days.groupBy(*DAY_KEY)
        .agg(F.min(struct("since", "first_ms")).alias("arrival"))
        .select(*DAY_KEY, F.min("arrival").over(later_days_window).alias("arrival"))
        .select(*DAY_KEY, "arrival.*")
    )
    next_beat_ms = F.min("first_ms").over(Window.partitionBy(*DAY_KEY).orderBy("since"))
    candidates = union_by_name([next_day_beats, drop_missing(later_beats, "since")])
    return candidates.select(
        *DAY_KEY, "since", next_beat_ms.alias("next_ms")
    ).distinct()
