"""Participant- and cohort-level queries: adherence, baselines, rhythms and episodes."""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import cohort, episodes, rhythms
from pulsegrid.operators.beats import daily_adherence
from pulsegrid.operators.daily import daily_features, hourly_steps
from pulsegrid.operators.minutes import observed_minutes
from pulsegrid.queries.inputs import load_observations
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import materialize


def valid_day_features(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Average each participant's daily features over valid wear days."""
    observations = load_observations(spark, data_dir)
    return cohort.valid_day_features(daily_features(observations, sensors=sensors))


def adherence_by_study_week(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute wear time and retention by week since each participant's start date."""
    observations = load_observations(spark, data_dir)
    adherence = materialize(
        daily_adherence(observations, sensor=sensors.beats), "adherence"
    )
    return cohort.adherence_by_study_week(adherence)


def rolling_baselines(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compare daily features with the participant's baseline over the previous two weeks."""
    observations = load_observations(spark, data_dir)
    return cohort.rolling_baselines(daily_features(observations, sensors=sensors))


def feature_correlations(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Correlate the main daily features across the cohort and within participants."""
    observations = load_observations(spark, data_dir)
    return cohort.feature_correlations(daily_features(observations, sensors=sensors))


def diurnal_profile(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Summarise the cohort's heart rate and stress by local hour of day."""
    return rhythms.diurnal_profile(load_observations(spark, data_dir), sensors=sensors)


def rest_activity_rhythm(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute the stability, fragmentation and amplitude of each participant's activity rhythm."""
    observations = load_observations(spark, data_dir)
    return rhythms.rest_activity_rhythm(
        hourly_steps(observations, sensor=sensors.steps)
    )


def heart_rate_cosinor(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Fit the MESOR, amplitude and acrophase of each participant's 24-hour heart-rate rhythm."""
    return rhythms.heart_rate_cosinor(
        load_observations(spark, data_dir), sensor=sensors.heart_rate
    )


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained walking bouts, allowing for short pauses."""
    return episodes.activity_bouts(observed_minutes(load_observations(spark, data_dir)))


def stress_episodes(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Detect high-stress episodes and summarise the heart rate during each."""
    return episodes.stress_episodes(load_observations(spark, data_dir), sensors=sensors)


def timezone_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's time zone intervals to identify travel that distorts local days."""
    return episodes.timezone_intervals(load_observations(spark, data_dir))
