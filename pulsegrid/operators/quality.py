"""Data quality checks: input validation, coverage metrics and audits of what cleaning removes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    timestamp_millis,
    when,
)

from pulsegrid.errors import InvalidInputError
from pulsegrid.functions.frames import previous_non_null
from pulsegrid.functions.numeric import count_distinct_with_null, percent, sum_or_zero
from pulsegrid.functions.sql import alias_columns
from pulsegrid.functions.time import DAY_MINUTES, DAY_MS, MINUTE_MS, bucket, date_of
from pulsegrid.operators.clean import (
    add_local_time,
    add_valid_zone,
    coerce_time,
    filter_by_sensors,
    filter_valid_time,
)
from pulsegrid.operators.dedupe import participant_day_window, is_first_at_timestamp
from pulsegrid.operators.minutes import MINUTE_START_MS
from pulsegrid.operators.reports import VALID_DAY_PERCENT
from pulsegrid.schema import (
    DATA_TYPE,
    DAY_KEY,
    PARTICIPANT,
    SERIES_KEY,
    TIME,
    WEAR_MINUTES,
)
from pulsegrid.sensors import SENSORS, STEPS, Sensor, Sensors


def validate_readings(readings: DataFrame) -> DataFrame:
    """Validate the raw readings in a single pass and return one result row per check.

    A missing time zone is not fatal, since local time falls back to UTC. Use
    `require_valid_readings` to enforce the fatal checks.
    """
    has_time = TIME in readings.columns
    checks = {
        "has_rows": (count("*"), True),
        "has_time_column": (lit(int(has_time)), True),
        "has_readable_time": (count(TIME) if has_time else lit(0), True),
        "has_valid_zone": (count("valid_zone"), False),
    }
    check_results = [
        struct(
            lit(name).alias("check_name"),
            n_found.cast("long").alias("n_found"),
            count("*").alias("n_rows"),
            (n_found > 0).alias("passed"),
            lit(fatal).alias("fatal"),
        )
        for name, (n_found, fatal) in checks.items()
    ]
    df = add_valid_zone(coerce_time(readings) if has_time else readings)
    return df.agg(array(*check_results).alias("verdicts")).select(inline("verdicts"))


def require_rows(
    table: DataFrame, table_name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``table``, or raise `InvalidInputError` if it is empty or lacks any of ``columns``."""
    missing = [column for column in columns if column not in table.columns]
    if missing:
        raise InvalidInputError(
            f"Columns are missing from {table_name}: {', '.join(missing)}"
        )
    if table.isEmpty():
        raise InvalidInputError(f"There are no rows in {table_name}")
    return table


def require_valid_readings(readings: DataFrame) -> DataFrame:
    """Return ``readings``, or raise if they fail a fatal check of `validate_readings`.

    The scan stops at the first valid timestamp, so the check is very cheap on good data.
    """
    if (
        TIME in readings.columns
        and not filter_valid_time(coerce_time(readings)).isEmpty()
    ):
        return readings
    require_rows(readings, "the readings", [TIME])
    raise InvalidInputError("No reading has a readable time")


def require_sensor(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Return the sensor's rows, or raise `InvalidInputError` if there are none."""
    return require_rows(
        filter_by_sensors(readings, sensor), f"data type {sensor.data_type}"
    )


def count_duplicate_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``n_rows``. The result is empty if all keys are unique."""
    return table.groupBy(*keys).agg(count("*").alias("n_rows")).where(col("n_rows") > 1)


def qc_counts(observations: DataFrame) -> DataFrame:
    """Count rows per participant and data type, as ``n_rows``."""
    return observations.groupBy(*SERIES_KEY).agg(count("*").alias("n_rows"))


def qc_coverage(readings: DataFrame, look_for_repeats: bool = True) -> DataFrame:
    """Summarize the time range and day counts of cleaned readings per participant and data type.

    Null counts as a distinct date and timestamp. ``n_dup_ts`` is 0 unless duplicates remain after
    cleaning. Detecting them sorts every row, so a job that has just deduplicated can skip the
    check with ``look_for_repeats=False``.
    """
    is_new_time = (
        is_first_at_timestamp(participant_day_window())
        if look_for_repeats
        else lit(True)
    )
    daily_stats = (
        readings.withColumn("is_new_time", is_new_time)
        .groupBy(*SERIES_KEY, "date_utc", "date_local")
        .agg(
            count("*").alias("n_rows"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
            count_if("is_new_time").alias("n_times"),
        )
    )
    return daily_stats.groupBy(*SERIES_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count_distinct_with_null("date_utc").alias("n_days_utc"),
        count_distinct_with_null("date_local").alias("n_days_local"),
        F.sum("n_times").alias("n_unique_ts"),
        (F.sum("n_rows") - F.sum("n_times")).alias("n_dup_ts"),
    )


def sensor_inventory(readings: DataFrame) -> DataFrame:
    """Summarize the counts and time range of each stored sensor dataset, keyed by ``slug``."""
    series_aggs = alias_columns(
        n_rows="count(*)", first_ts="min(ts_utc)", last_ts="max(ts_utc)"
    )
    sensor_aggs = alias_columns(
        n_rows="sum(n_rows)",
        n_data_types=f"count(DISTINCT {DATA_TYPE})",
        n_participants=f"count(DISTINCT {PARTICIPANT})",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
    )
    return (
        readings.groupBy("slug", *SERIES_KEY)
        .agg(*series_aggs)
        .groupBy("slug")
        .agg(*sensor_aggs)
    )


def plausibility_audit(
    observations: DataFrame, sensors: Sensors = SENSORS
) -> DataFrame:
    """Count the values that are missing or are below, above or within each sensor's limits."""
    bounded_sensors = (sensors.beats, sensors.heart_rate, sensors.stress)
    value = coalesce(*(sensor.value() for sensor in bounded_sensors))
    low = coalesce(*(when(sensor.recorded(), sensor.low) for sensor in bounded_sensors))
    high = coalesce(
        *(when(sensor.recorded(), sensor.high) for sensor in bounded_sensors)
    )
    return (
        filter_by_sensors(observations, *bounded_sensors)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            count_if(value < low).alias("n_below"),
            count_if(value > high).alias("n_above"),
            count_if(value.between(low, high)).alias("n_kept"),
        )
        .withColumn("pct_kept", percent("n_kept", "n_rows"))
    )


def recording_gaps(readings: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find recording gaps per participant and sensor. Duplicates do not affect the result.

    A qualifying gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's
    first and last timestamps are shuffled. Gaps within a day are found per day, and gaps between
    days are found from one summary row per day.
    """
    threshold_ms = longer_than_minutes * MINUTE_MS
    bucket_bounds = (
        filter_valid_time(readings)
        .groupBy(
            *SERIES_KEY, bucket(TIME, DAY_MS).alias("day"), bucket(TIME, threshold_ms)
        )
        .agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
    )

    def add_gap(intervals: DataFrame, *partition_cols: str) -> DataFrame:
        gap_start = lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        gap = struct(gap_start.alias("start"), col("first").alias("end"))
        return intervals.withColumn(
            "gap", when(col("first") - gap_start > threshold_ms, gap)
        )

    daily_bounds = (
        add_gap(bucket_bounds, *SERIES_KEY, "day")
        .groupBy(*SERIES_KEY, "day")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            collect_list("gap").alias("inner_gaps"),
        )
    )
    gaps = add_gap(daily_bounds, *SERIES_KEY).select(
        *SERIES_KEY, inline(array_compact(array_append("inner_gaps", col("gap"))))
    )
    return gaps.select(
        *SERIES_KEY,
        timestamp_millis("start").alias("gap_start"),
        timestamp_millis("end").alias("gap_end"),
        ((col("end") - col("start")) / MINUTE_MS).alias("gap_minutes"),
    )


def step_counter_check(observations: DataFrame, sensor: Sensor = STEPS) -> DataFrame:
    """Reconcile step increments with the watch's cumulative counter on each local date.

    A decrease in the counter is treated as a reset. ``counter_steps`` is the total derived from
    the counter after adjusting for resets.
    """
    day_key = (PARTICIPANT, "date_local")
    counter = col("total_steps")
    delta = col("rise")
    prev_counter = previous_non_null(
        counter, Window.partitionBy(*day_key).orderBy(TIME)
    )
    return (
        add_local_time(filter_by_sensors(filter_valid_time(observations), sensor))
        .withColumn("rise", counter - prev_counter)
        .groupBy(*day_key)
        .agg(
            sum_or_zero("steps").alias("steps_sum"),
            F.max(counter).alias("counter_max"),
            count(delta).alias("n_pairs"),
            count_if(delta < 0).alias("n_resets"),
            count_if((delta >= 0) & ~delta.eqNullSafe(col("steps"))).alias(
                "n_mismatches"
            ),
            F.sum(when(delta >= 0, delta).otherwise(counter)).alias("counter_steps"),
        )
    )


def wear_agreement(
    signals: DataFrame, adherence: DataFrame, min_percent: float = VALID_DAY_PERCENT
) -> DataFrame:
    """Compare wear time from beat gaps with wear time from smoothed minutes, per UTC date.

    ``valid_by`` indicates which of the two estimates meet the valid-day threshold.
    """
    threshold = DAY_MINUTES * min_percent / 100
    from_beats = col("beat_wear_min")
    from_minutes = col("minute_wear_min")
    valid_by = (
        when((from_beats >= threshold) & (from_minutes >= threshold), "both")
        .when(from_beats >= threshold, "beats")
        .when(from_minutes >= threshold, "minutes")
        .otherwise("neither")
    )
    beat_wear = adherence.select(*DAY_KEY, col(WEAR_MINUTES).alias("beat_wear_min"))
    return (
        signals.groupBy(PARTICIPANT, date_of(MINUTE_START_MS).alias("date"))
        .agg(
            count("*").alias("grid_minutes"), count_if("wear").alias("minute_wear_min")
        )
        .join(beat_wear, list(DAY_KEY), "left")
        .fillna({"beat_wear_min": 0.0})
        .withColumns(
            {"difference_min": from_beats - from_minutes, "valid_by": valid_by}
        )
    )
