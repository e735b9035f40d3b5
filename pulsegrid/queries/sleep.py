"""Queries for the minute grid, sleep scoring and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.functions.time import minute_start
from pulsegrid.operators import diary, minutes, sleep, sleep_metrics
from pulsegrid.operators.daily import hourly_steps
from pulsegrid.plans.sleep import write_periods, write_sleep_tables
from pulsegrid.queries.inputs import (
    load_measurements,
    load_minute_table,
    load_observations,
    output_folder,
)
from pulsegrid.schema import MEASURES, NIGHT_KEY, PARTICIPANT, READING_KEY
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import materialize
from pulsegrid.sources.tables import read_table, write_table


def minute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wear, movement, heart rate, steps and the night window on a gap-free minute grid."""
    columns = ["wear_raw", "wear", "zc", "hr", "steps", "monitoring_date", "in_night"]
    signals = minutes.minute_signals(load_minute_table(spark, data_dir))
    return signals.select(PARTICIPANT, "minute_ts", *columns)


def minute_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every minute as sleep, wake or non-wear and assign its period ID."""
    scoring_cols = [
        "wear",
        "sleep_raw",
        "sleep_smooth",
        "sleep_bridge",
        "sleep_run",
        "sleep_run_length",
    ]
    return sleep.minute_states(
        sleep.score_and_number_nights(load_minute_table(spark, data_dir))
    ).select(
        PARTICIPANT,
        "minute_ts",
        "monitoring_date",
        *scoring_cols,
        "sleep",
        "state",
        "period_id",
    )


def minute_states_local(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Return minute states and write periods, labels and hourly steps, all in local time."""
    observations = load_observations(spark, data_dir)
    folder = output_folder(spark, out)
    write_table(
        hourly_steps(observations, "local", sensors.steps), folder, "hourly_steps"
    )
    time_cols = [
        "timezone_used",
        "minute_local",
        "date_local",
        "hour_local",
        "monitoring_date",
    ]
    scoring_cols = [
        "wear",
        "sleep_raw",
        "sleep_smooth",
        "sleep_bridge",
        "sleep_run",
        "sleep_run_length",
    ]
    state_cols = ["sleep", "state", "state_change", "period_id"]
    packed_observations = materialize(
        load_observations(spark, data_dir, packed=True), "observations", compact=True
    )
    states = write_sleep_tables(packed_observations, folder, clock="local")[
        "minute_states"
    ]
    return states.select(
        PARTICIPANT, "minute_ts", *time_cols, "in_night", *scoring_cols, *state_cols
    )


def period_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize each contiguous state period. Also write the sleep and wake periods separately."""
    nights = sleep.score_observed_nights(load_minute_table(spark, data_dir))
    return write_periods(nights, output_folder(spark, out))["period_summary"]


def sleep_wake_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only sleep and wake periods, keeping the period IDs assigned before filtering."""
    nights = sleep.score_observed_nights(load_minute_table(spark, data_dir))
    return sleep.filter_sleep_wake(sleep.period_summary(sleep.state_runs(nights)))


def period_summary_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contiguous state period, with nights in the participant's local time."""
    minute_table = load_minute_table(spark, data_dir, clock="local")
    return sleep.period_summary(
        sleep.state_runs(sleep.score_observed_nights(minute_table))
    )


def nightly_hypnograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sleep and wake runs within each monitoring date, ready for plotting."""
    runs = sleep.state_runs(
        sleep.score_observed_nights(load_minute_table(spark, data_dir))
    )
    run_bounds = (
        minute_start(bound).alias(f"run_{bound}") for bound in ("start", "end")
    )
    return sleep.filter_sleep_wake(runs).select(*NIGHT_KEY, "state", *run_bounds)


def label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the minute-level sleep labels to every observation."""
    observations = materialize(
        load_measurements(spark, data_dir), "observations", compact=True
    )
    nights = sleep.score_and_number_nights(
        minutes.build_minute_table(observations), skip_empty=True
    )
    labelled = sleep.label_observations(observations, nights)
    return labelled.select(*READING_KEY, *MEASURES, "minute_ts", *sleep.LABEL_COLUMNS)


def period_summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the raw readings within each sleep or wake period."""
    minute_table = load_minute_table(spark, data_dir, sleep.reading_statistics())
    states = sleep.minute_states(
        sleep.score_and_number_nights(minute_table, skip_empty=True), observed_only=True
    )
    return sleep.period_summary_long(states)


def daily_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep and wake time per monitoring date, from 20:00 to 20:00 UTC."""
    return sleep.daily_state_summary(
        sleep.score_observed_nights(load_minute_table(spark, data_dir))
    )


def daily_state_summary_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep and wake time per monitoring date in each participant's local time."""
    minute_table = load_minute_table(spark, data_dir, clock="local")
    return sleep.daily_state_summary(sleep.score_observed_nights(minute_table))


def nightly_sleep_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep onset, final awakening, sleep time, interruptions and efficiency per night."""
    return sleep_metrics.nightly_sleep_metrics(
        sleep.score_observed_nights(load_minute_table(spark, data_dir))
    )


def sleep_hrv(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute heart-rate variability during sleep and wake for each monitoring date."""
    observations = load_observations(spark, data_dir)
    nights = sleep.score_observed_nights(load_minute_table(spark, data_dir))
    return sleep_metrics.sleep_hrv(observations, nights, sensors.beats)


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-to-day consistency of each participant's sleep-wake pattern."""
    return sleep_metrics.sleep_regularity(
        sleep.score_observed_nights(load_minute_table(spark, data_dir))
    )


def sleep_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sleep scoring sensitivity to the movement, heart-rate and minimum-run thresholds."""
    nights = minutes.pack_nights(load_minute_table(spark, data_dir), skip_empty=True)
    return sleep_metrics.sleep_threshold_sweep(nights)


def diary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule-based sleep scoring with participants' sleep diaries."""
    minute_table = load_minute_table(spark, data_dir)
    nights = sleep.score_observed_nights(minute_table)
    return diary.diary_agreement(
        read_table(spark, data_dir, "sleep_diary"), minute_table, nights
    )
