"""Episode detection: activity bouts, stress episodes, wear sessions and time zone intervals.

An episode can span any number of days. Episodes are detected per day, then merged across days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from pulsegrid.functions.frames import (
    forward_fill,
    next_non_null,
    previous_non_null,
    running_count,
    is_run_start,
)
from pulsegrid.functions.numeric import as_flag
from pulsegrid.functions.time import DAY_MINUTES, DAY_MS, MINUTE_MS, bucket
from pulsegrid.operators.clean import (
    add_utc_date,
    add_valid_zone,
    drop_missing,
    filter_plausible,
    filter_by_sensors,
    filter_valid_time,
)
from pulsegrid.operators.sequences import (
    assign_blocks,
    merge_spans,
    merge_spans_by_day,
    compute_run_offsets,
)
from pulsegrid.schema import PARTICIPANT, TIME
from pulsegrid.sensors import BEATS, SENSORS, Sensor, Sensors
from pulsegrid.session import materialize

SESSION_GAP_MS = 5 * MINUTE_MS


def activity_bouts(
    minutes: DataFrame, min_steps: float = 60, max_pause: int = 2, min_minutes: int = 10
) -> DataFrame:
    """Detect walking bouts in `observed_minutes`: runs of active minutes, allowing short pauses.

    Steps and heart rate are aggregated over the whole bout, including pauses.
    """
    minute = col("minute")
    window = Window.partitionBy(PARTICIPANT, "block").orderBy(minute)
    pause_minutes = (
        next_non_null("active_at", window) - previous_non_null("active_at", window) - 1
    )
    is_active = col("steps") >= min_steps
    walking_spans = (
        assign_blocks(minutes, "minute", DAY_MINUTES, margin=max_pause)
        .withColumn("active_at", when(is_active, minute))
        .withColumn("walking", is_active | (pause_minutes <= max_pause))
        .where(col("walking") & ~col("in_margin"))
        .select(
            PARTICIPANT,
            (minute * MINUTE_MS).alias("start_ms"),
            ((minute + 1) * MINUTE_MS).alias("end_ms"),
            as_flag(is_active).alias("active_minutes"),
            "steps",
            "hr",
            as_flag(col("hr").isNotNull()).alias("n_hr"),
        )
    )
    aggs = dict.fromkeys(["active_minutes", "steps", "hr", "n_hr"], F.sum)
    bouts = merge_spans(walking_spans, PARTICIPANT, max_pause * MINUTE_MS, aggs).select(
        PARTICIPANT,
        timestamp_millis("start_ms").alias("bout_start"),
        timestamp_millis("end_ms").alias("bout_end"),
        bucket("end_ms - start_ms", MINUTE_MS).alias("duration_min"),
        "active_minutes",
        col("steps").alias("steps_sum"),
        try_divide("hr", "n_hr").alias("hr_mean"),
    )
    return bouts.where(col("duration_min") >= min_minutes)


def stress_episodes(
    observations: DataFrame,
    sensors: Sensors = SENSORS,
    min_level: float = 76,
    max_gap_minutes: int = 15,
) -> DataFrame:
    """Detect runs of closely spaced high-stress samples, with the mean heart rate of each run.

    Stress and heart rate rows are sorted together, so the previous and next stress samples
    determine whether a row falls within an episode. This avoids a range join.
    """
    max_gap_ms = max_gap_minutes * MINUTE_MS
    stress = sensors.stress
    heart_rate = sensors.heart_rate
    samples = filter_plausible(
        filter_valid_time(observations), stress, heart_rate
    ).select(
        PARTICIPANT,
        TIME,
        stress.value().alias("level"),
        heart_rate.value().alias("rate"),
    )
    window = Window.partitionBy(PARTICIPANT, "block").orderBy(
        TIME, asc_nulls_last("level")
    )
    level = col("level")
    prev_sample = col("before")
    next_sample = col("after")
    continues = (next_sample["level"] >= min_level) & (
        next_sample[TIME] - prev_sample[TIME] <= max_gap_ms
    )
    in_episode = (prev_sample["level"] >= min_level) & (
        continues | (col(TIME) == prev_sample[TIME])
    )
    sample_spans = (
        assign_blocks(samples, TIME, DAY_MS, margin=max_gap_ms)
        .withColumn("sample", when(level.isNotNull(), struct(TIME, level)))
        .withColumns(
            {
                "before": forward_fill("sample", window),
                "after": next_non_null("sample", window),
            }
        )
        .where(in_episode & ~col("in_margin"))
        .select(
            PARTICIPANT,
            prev_sample[TIME].alias("start_ms"),
            when(continues, next_sample[TIME])
            .otherwise(prev_sample[TIME])
            .alias("end_ms"),
            as_flag(level.isNotNull()).alias("n_samples"),
            as_flag(level.isNull()).alias("n_hr"),
            "level",
            "rate",
            level.alias("stress_max"),
        )
    )
    aggs = dict.fromkeys(["n_samples", "n_hr", "level", "rate"], F.sum) | {
        "stress_max": F.max
    }
    return merge_spans(sample_spans, PARTICIPANT, 0, aggs).select(
        PARTICIPANT,
        timestamp_millis("start_ms").alias("episode_start"),
        timestamp_millis("end_ms").alias("episode_end"),
        "n_samples",
        try_divide("level", "n_samples").alias("stress_mean"),
        "stress_max",
        "n_hr",
        try_divide("rate", "n_hr").alias("hr_mean"),
    )


def wear_spans(readings: DataFrame, sensor: Sensor = BEATS) -> DataFrame:
    """Aggregate beats that have an interval, including duplicates, into spans of confirmed wear.

    Beats in the same `SESSION_GAP_MS` bucket always belong to the same session, so they are
    pre-aggregated before the shuffle.
    """
    return (
        drop_missing(
            filter_by_sensors(filter_valid_time(readings), sensor), sensor.measure
        )
        .groupBy(PARTICIPANT, bucket(TIME, SESSION_GAP_MS).alias("slot"))
        .agg(
            F.min(TIME).alias("start_ms"),
            F.max(TIME).alias("end_ms"),
            count("*").alias("n_rows"),
        )
        .drop("slot")
    )


def condense_wear_spans(spans: DataFrame) -> DataFrame:
    """Merge `wear_spans` within each day, without changing the resulting `wear_sessions`."""
    return merge_spans_by_day(
        spans, PARTICIPANT, SESSION_GAP_MS, {"n_rows": F.sum}
    ).drop("day")


def wear_sessions(spans: DataFrame) -> DataFrame:
    """Merge `wear_spans` into sessions whose beats are at most five minutes apart."""
    return merge_spans(spans, PARTICIPANT, SESSION_GAP_MS, {"n_rows": F.sum}).select(
        PARTICIPANT,
        timestamp_millis("start_ms").alias("session_start"),
        timestamp_millis("end_ms").alias("session_end"),
        ((col("end_ms") - col("start_ms")) / MINUTE_MS).alias("duration_min"),
        "n_rows",
    )


def timezone_intervals(observations: DataFrame) -> DataFrame:
    """Return each participant's consecutive runs in one valid time zone, numbered from 1.

    If sensors disagree at a timestamp, the zone name that sorts first is used.
    """
    zone_col = "timezone_used"
    day_key = ["date_utc", PARTICIPANT]
    window = Window.partitionBy(*day_key).orderBy(TIME)
    daily_runs = materialize(
        drop_missing(
            add_valid_zone(add_utc_date(filter_valid_time(observations))), "valid_zone"
        )
        .groupBy(*day_key, TIME)
        .agg(F.min("valid_zone").alias(zone_col))
        .withColumn("moved", is_run_start(zone_col, window))
        .withColumn("run", running_count(col("moved"), window))
        .groupBy(*day_key, "run", zone_col)
        .agg(
            F.min(TIME).alias("first_ms"),
            F.max(TIME).alias("last_ms"),
            count("*").alias("n"),
        ),
        "daily-stays",
    )
    day_summaries = daily_runs.groupBy(*day_key).agg(
        min_by(zone_col, "run").alias("opens"),
        max_by(zone_col, "run").alias("closes"),
        F.max("run").alias("n_runs"),
    )
    return (
        daily_runs.join(
            compute_run_offsets(day_summaries, PARTICIPANT, "date_utc"), day_key
        )
        .groupBy(
            PARTICIPANT, (col("runs_before") + col("run")).alias("stay_id"), zone_col
        )
        .agg(
            timestamp_millis(F.min("first_ms")).alias("first_ts"),
            timestamp_millis(F.max("last_ms")).alias("last_ts"),
            F.sum("n").alias("n_points"),
        )
    )
