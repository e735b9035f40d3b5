"""Aggregate observations to one row per participant and day.

The *simple* summaries describe the data as recorded. The *detailed* features apply the sensors'
plausibility limits, and make up the study's main table. Observations without a valid timestamp are
grouped into one row per participant with a null date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, timestamp_millis

from pulsegrid.errors import InvalidInputError
from pulsegrid.functions.sql import derive, literal, alias_columns
from pulsegrid.functions.time import DAY_MS, HOUR_MS, to_timestamp_ntz
from pulsegrid.operators.beats import daily_beats
from pulsegrid.operators.clean import (
    Clock,
    add_analysis_date,
    is_local,
    filter_by_sensors,
)
from pulsegrid.operators.combine import union_by_name
from pulsegrid.schema import DATA_TYPE, DAY_KEY, DETAILED_TABLES, PARTICIPANT
from pulsegrid.sensors import (
    ENHANCED_BEATS,
    HEART_RATE,
    SENSORS,
    STEPS,
    STRESS,
    Sensor,
    Sensors,
)

ACTIVE_HOUR_STEPS = 100

# The watch's stress bands, with inclusive bounds. Fractional levels between bands match neither.
STRESS_BANDS = {"rest": (1, 25), "low": (26, 50), "medium": (51, 75), "high": (76, 100)}


@dataclass(frozen=True)
class _SummarySpec:
    """Daily aggregate expressions for a sensor's rows that satisfy the ``counted`` predicate."""

    sensor: Sensor
    counted: Column
    aggregates: dict[str, str]


def _aggregate_daily(
    observations: DataFrame, clock: Clock, *specs: _SummarySpec
) -> DataFrame:
    """Aggregate several sensors in one pass. A sensor's columns are null on days it has no rows."""
    sensor_rows = filter_by_sensors(
        observations, *(spec.sensor for spec in specs)
    ).where(reduce(or_, (spec.sensor.recorded() & spec.counted for spec in specs)))
    aggregates = {
        name: f"if({DATA_TYPE} = {literal(spec.sensor.data_type)}, {aggregate}, NULL)"
        for spec in specs
        for name, aggregate in spec.aggregates.items()
    }
    daily_by_sensor = (
        add_analysis_date(sensor_rows, clock)
        .groupBy(*DAY_KEY, DATA_TYPE)
        .agg(*alias_columns(**aggregates))
    )
    return _merge_daily_rows(daily_by_sensor.drop(DATA_TYPE))


def _merge_daily_rows(df: DataFrame) -> DataFrame:
    aggregates = {name: f"max(`{name}`)" for name in df.columns if name not in DAY_KEY}
    return df.groupBy(*DAY_KEY).agg(*alias_columns(**aggregates))


def combine_daily(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the null-safe full outer join of the daily tables.

    A table's columns are null for days it lacks. Each table has one row per day and shares only
    the key columns, so a union followed by an aggregation joins any number of them in one shuffle.
    """
    if not tables:
        raise InvalidInputError("There is no daily table to combine")
    features = [
        name for table in tables for name in table.columns if name not in DAY_KEY
    ]
    if len(set(features)) < len(features):
        raise ValueError("Daily tables must not share a column other than their key")
    return _merge_daily_rows(union_by_name(tables))


def _raw_steps_spec(sensor: Sensor) -> _SummarySpec:
    aggregates = {
        "steps_sum_24hr": "coalesce(sum(steps), 0)",
        "steps_max_total_24hr": "max(total_steps)",
        "n_rows_step": "count(*)",
    }
    return _SummarySpec(sensor, lit(True), aggregates)


def _raw_heart_rate_spec(sensor: Sensor) -> _SummarySpec:
    aggregates = {
        "hr_mean_24hr": "avg(beats_per_minute)",
        "hr_min_24hr": "min(beats_per_minute)",
        "hr_max_24hr": "max(beats_per_minute)",
        "n_rows_hr": "count(*)",
    }
    return _SummarySpec(sensor, isnotnull(sensor.measure), aggregates)


def _raw_stress_spec(sensor: Sensor) -> _SummarySpec:
    aggregates = {
        "stress_mean_24hr": "avg(stress_level)",
        "stress_max_24hr": "max(stress_level)",
        "n_rows_stress": "count(*)",
    }
    return _SummarySpec(sensor, isnotnull(sensor.measure), aggregates)


def _raw_beats_spec(sensor: Sensor) -> _SummarySpec:
    aggregates = {
        "n_rows_bbi": "count(*)",
        "n_nonmissing_bbi": "count(bbi)",
        "mean_bbi_24hr": "avg(bbi)",
        "sd_bbi_24hr": "stddev(bbi)",
    }
    return _SummarySpec(sensor, lit(True), aggregates)


def _valid_stress_spec(sensor: Sensor) -> _SummarySpec:
    aggregates = {
        "n_stress": "count(*)",
        "stress_mean_24hr": "avg(stress_level)",
        "stress_min_24hr": "min(stress_level)",
        "stress_max_24hr": "max(stress_level)",
        "stress_sd_24hr": "stddev(stress_level)",
        **{
            f"stress_{band}_24hr": f"avg(stress_{band}_flag) * 100"
            for band in STRESS_BANDS
        },
    }
    return _SummarySpec(sensor, sensor.plausible(), aggregates)


def _plausible_heart_rate_spec(sensor: Sensor) -> _SummarySpec:
    aggregates = {
        "n_hr": "count(*)",
        "hr_mean_24hr": "avg(beats_per_minute)",
        "hr_min_24hr": "min(beats_per_minute)",
        "hr_max_24hr": "max(beats_per_minute)",
        "hr_sd_24hr": "stddev(beats_per_minute)",
    }
    return _SummarySpec(sensor, sensor.plausible(), aggregates)


def daily_steps_simple(
    observations: DataFrame, clock: Clock = "utc", sensor: Sensor = STEPS
) -> DataFrame:
    """Compute the daily sum of step increments and the maximum of the cumulative counter."""
    return _aggregate_daily(observations, clock, _raw_steps_spec(sensor))


def daily_hr_simple(
    observations: DataFrame, clock: Clock = "utc", sensor: Sensor = HEART_RATE
) -> DataFrame:
    """Summarize all non-null heart rates per day, including implausible values."""
    return _aggregate_daily(observations, clock, _raw_heart_rate_spec(sensor))


def daily_stress_simple(
    observations: DataFrame, clock: Clock = "utc", sensor: Sensor = STRESS
) -> DataFrame:
    """Summarize all non-null stress levels per day, including the status codes -1 and -2."""
    return _aggregate_daily(observations, clock, _raw_stress_spec(sensor))


def daily_bbi_check(
    observations: DataFrame, clock: Clock = "utc", sensor: Sensor = ENHANCED_BEATS
) -> DataFrame:
    """Count enhanced beats per day, with the unfiltered mean and standard deviation of ``bbi``."""
    return _aggregate_daily(observations, clock, _raw_beats_spec(sensor))


def daily_simple(
    observations: DataFrame, clock: Clock = "utc", sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute the four simple summaries as one table."""
    return _aggregate_daily(
        observations,
        clock,
        _raw_steps_spec(sensors.steps),
        _raw_heart_rate_spec(sensors.heart_rate),
        _raw_stress_spec(sensors.stress),
        _raw_beats_spec(sensors.enhanced_beats),
    )


def add_stress_band_flags(observations: DataFrame) -> DataFrame:
    """Add ``stress_<band>_flag`` per band: 1 if the level is in it, 0 if not, null if missing."""
    flags = {
        f"stress_{band}_flag": f"int(stress_level BETWEEN {low} AND {high})"
        for band, (low, high) in STRESS_BANDS.items()
    }
    return derive(observations, **flags)


def daily_stress(
    observations: DataFrame, clock: Clock = "utc", sensor: Sensor = STRESS
) -> DataFrame:
    """Summarize valid stress levels per day, with the percentage of samples (not time) per band."""
    return _aggregate_daily(
        add_stress_band_flags(observations), clock, _valid_stress_spec(sensor)
    )


def daily_hr(
    observations: DataFrame, clock: Clock = "utc", sensor: Sensor = HEART_RATE
) -> DataFrame:
    """Summarize plausible heart rates per day, weighting all readings equally."""
    return _aggregate_daily(observations, clock, _plausible_heart_rate_spec(sensor))


def _aggregate_steps_by_hour(
    observations: DataFrame, clock: Clock, sensor: Sensor, active_above: float
) -> DataFrame:
    steps_expr = "coalesce(sum(steps), 0)"
    aggregates = alias_columns(
        hourly_steps=steps_expr,
        over_100_flag=f"int({steps_expr} > {literal(active_above)})",
        counter="max(total_steps)",
        n_rows="count(*)",
    )
    sensor_rows = add_analysis_date(filter_by_sensors(observations, sensor), clock)
    return sensor_rows.groupBy(*DAY_KEY, "hour").agg(*aggregates)


def hourly_steps(
    observations: DataFrame,
    clock: Clock = "utc",
    sensor: Sensor = STEPS,
    active_above: float = ACTIVE_HOUR_STEPS,
) -> DataFrame:
    """Sum steps per hour. Hours with only null values get 0; hours without rows are omitted.

    With the local clock, ``hour_start`` has no time zone, and a repeated hour (e.g. when DST ends)
    is aggregated into one row.
    """
    start_ms = f"unix_date(date) * {DAY_MS}L + hour * {HOUR_MS}"
    hour_start = (
        to_timestamp_ntz(start_ms)
        if is_local(clock)
        else timestamp_millis(expr(start_ms))
    )
    return _aggregate_steps_by_hour(observations, clock, sensor, active_above).select(
        PARTICIPANT,
        hour_start.alias("hour_start"),
        "date",
        "hourly_steps",
        "over_100_flag",
    )


def daily_steps(
    observations: DataFrame,
    clock: Clock = "utc",
    sensor: Sensor = STEPS,
    active_above: float = ACTIVE_HOUR_STEPS,
) -> DataFrame:
    """Compute daily step totals and statistics of the hourly counts over the observed hours."""
    aggregates = alias_columns(
        steps_totalsteps_24hr="max(counter)",
        steps_sumsteps_24hr="sum(hourly_steps)",
        n_rows_steps="sum(n_rows)",
        steps_minhourlysteps_24hr="min(hourly_steps)",
        steps_maxhourlysteps_24hr="max(hourly_steps)",
        steps_meanhourlysteps_24hr="avg(hourly_steps)",
        steps_sdhourlysteps_24hr="stddev(hourly_steps)",
        steps_pcstepsover100_24hr="avg(over_100_flag) * 100",
        n_hours_with_data="count(*)",
    )
    return (
        _aggregate_steps_by_hour(observations, clock, sensor, active_above)
        .groupBy(*DAY_KEY)
        .agg(*aggregates)
    )


def daily_features(
    observations: DataFrame, clock: Clock = "utc", sensors: Sensors = SENSORS
) -> DataFrame:
    """Build the study's main table: wear time, HRV, stress, steps and heart rate per day."""
    beat_features = daily_beats(observations, sensors.beats, clock)
    stress_hr_features = _aggregate_daily(
        add_stress_band_flags(observations),
        clock,
        _valid_stress_spec(sensors.stress),
        _plausible_heart_rate_spec(sensors.heart_rate),
    )
    combined = combine_daily(
        [
            beat_features,
            stress_hr_features,
            daily_steps(observations, clock, sensors.steps),
        ]
    )
    return combined.selectExpr(*DAY_KEY, *chain(*DETAILED_TABLES.values()))
