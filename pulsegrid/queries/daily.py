"""Queries for daily summary tables and the underlying finer-grained tables."""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import beats, daily
from pulsegrid.plans.daily import (
    combine_stored_tables,
    write_daily_table,
    write_detailed_tables,
    write_simple_tables,
)
from pulsegrid.queries.inputs import load_observations, output_folder
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.sources.tables import read_table


def _write_required_daily_table(
    spark: SparkSession, data_dir: str, out: str | None, name: str, sensors: Sensors
) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    return write_daily_table(readings, output_folder(spark, out), name, sensors=sensors)


def daily_all_simple(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Join the unfiltered daily summaries of steps, heart rate, stress and enhanced beats."""
    observations = load_observations(spark, data_dir)
    return write_simple_tables(observations, output_folder(spark, out), sensors=sensors)


def daily_all(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Build the study's main table: wear time, HRV, stress, steps and heart rate per UTC day."""
    folder = output_folder(spark, out)
    write_detailed_tables(load_observations(spark, data_dir), folder, sensors=sensors)
    return combine_stored_tables(spark, folder)


def daily_all_local(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Build the main daily table using each participant's local dates."""
    return daily.daily_features(load_observations(spark, data_dir), "local", sensors)


def daily_adherence(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Compute daily wear time. Fails if the beat sensor is missing."""
    return _write_required_daily_table(spark, data_dir, out, "daily_adherence", sensors)


def daily_hrv(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Compute daily heart-rate variability. Fails if the beat sensor is missing."""
    return _write_required_daily_table(spark, data_dir, out, "daily_hrv", sensors)


def daily_stress(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Compute daily stress statistics and bands. Fails if the stress sensor is missing."""
    return _write_required_daily_table(spark, data_dir, out, "daily_stress", sensors)


def daily_steps(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Compute daily totals and statistics of hourly steps. Fails if the step sensor is missing."""
    return _write_required_daily_table(spark, data_dir, out, "daily_steps", sensors)


def daily_hr(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Summarise plausible heart rates per day. Fails if the heart-rate sensor is missing."""
    return _write_required_daily_table(spark, data_dir, out, "daily_hr", sensors)


def daily_steps_simple(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute the daily step sum and maximum counter value from unfiltered readings."""
    return daily.daily_steps_simple(
        load_observations(spark, data_dir), sensor=sensors.steps
    )


def daily_hr_simple(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute daily heart-rate statistics without plausibility limits."""
    return daily.daily_hr_simple(
        load_observations(spark, data_dir), sensor=sensors.heart_rate
    )


def daily_stress_simple(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute daily stress statistics without plausibility limits."""
    return daily.daily_stress_simple(
        load_observations(spark, data_dir), sensor=sensors.stress
    )


def daily_bbi_check(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute the daily count, mean and standard deviation of unfiltered enhanced beats."""
    return daily.daily_bbi_check(
        load_observations(spark, data_dir), sensor=sensors.enhanced_beats
    )


def beat_wear_credits(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Return the wear time contributed by each beat row, for debugging daily totals."""
    return beats.beat_wear_credits(
        load_observations(spark, data_dir), sensor=sensors.beats
    )


def hourly_steps(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute steps per observed hour and flag the active hours."""
    return daily.hourly_steps(load_observations(spark, data_dir), sensor=sensors.steps)


def hrv_five_minute(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute short-term heart-rate variability in five-minute windows."""
    return beats.hrv_five_minute(
        load_observations(spark, data_dir), sensor=sensors.beats
    )
