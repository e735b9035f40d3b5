"""Queries that fit a model to the cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsegrid.models import (
    artifacts,
    bootstrap,
    clustering,
    crossfit,
    effects,
    imputation,
    latent_states,
    predictions,
    spectrum,
    thresholds,
)
from pulsegrid.operators.beats import daily_adherence
from pulsegrid.operators.daily import daily_features, daily_hr
from pulsegrid.operators.minutes import observed_minutes
from pulsegrid.queries.inputs import load_minute_table, load_observations, output_folder
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.sources.tables import read_table, write_table, write_tables


def clip_beat_artifacts(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute daily HRV after iteratively removing outlier beats until none remain."""
    return artifacts.clip_beat_artifacts(
        load_observations(spark, data_dir), sensor=sensors.beats
    )


def hrv_spectrum(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute low- and high-frequency HRV power in five-minute windows."""
    return spectrum.hrv_spectrum(load_observations(spark, data_dir), sensors.beats)


def personal_hr_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each participant's threshold between resting and active heart rate."""
    return thresholds.personal_hr_threshold(
        observed_minutes(load_observations(spark, data_dir))
    )


def participant_date_effects(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Decompose daily heart rate into participant effects, date effects and residuals."""
    observations = load_observations(spark, data_dir)
    return effects.fit_participant_date_effects(
        daily_hr(observations, sensor=sensors.heart_rate)
    )


def bootstrap_cohort_means(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Estimate cohort means of the main daily features with cluster bootstrap intervals."""
    observations = load_observations(spark, data_dir)
    return bootstrap.bootstrap_cohort_means(
        daily_features(observations, sensors=sensors)
    )


def cluster_day_profiles(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Group participant-days into four clusters by their time-of-day step profiles."""
    profiles = clustering.build_day_profiles(
        load_observations(spark, data_dir), sensor=sensors.steps
    )
    return clustering.cluster_day_profiles(profiles)


def learn_sleep_from_diary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict sleep probabilities with a model trained on diary labels.

    Also writes evaluation metrics for the model and the rule-based baseline.
    """
    minutes = load_minute_table(spark, data_dir, clock="local")
    scored = predictions.learn_sleep_from_diary(
        minutes, read_table(spark, data_dir, "sleep_diary")
    )
    metrics = predictions.sleep_model_quality(scored)
    write_table(metrics, output_folder(spark, out), "sleep_model_quality")
    return scored.drop("rule_asleep")


def learn_stress_from_heart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Predict hourly stress from heart rate and steps, and write held-out error metrics."""
    scored = predictions.predict_stress_from_heart_rate(
        load_observations(spark, data_dir), sensors=sensors
    )
    metrics = crossfit.regression_quality(scored, "stress_mean", "stress_estimate")
    write_table(metrics, output_folder(spark, out), "stress_model_quality")
    return scored


def forecast_valid_day(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Predict the probability that the next day is a valid wear day, and write held-out metrics."""
    observations = load_observations(spark, data_dir)
    scored = predictions.forecast_valid_day(
        daily_adherence(observations, sensor=sensors.beats)
    )
    metrics = crossfit.classification_quality(scored, "valid_day", col("p_valid"))
    write_table(metrics, output_folder(spark, out), "forecast_quality")
    return scored


def latent_sleep_states(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Infer rest, activity and non-wear states without labels, and save the fitted model."""
    sequences = latent_states.build_symbol_sequences(load_minute_table(spark, data_dir))
    model = latent_states.fit_state_model(sequences)
    write_tables(model.tables(spark), output_folder(spark, out))
    return latent_states.decode_states(sequences, model)


def imputation_gaps(
    spark: SparkSession,
    data_dir: str,
    sensors: Sensors = SENSORS,
    max_gap_days: int | None = imputation.MAX_GAP_DAYS,
) -> DataFrame:
    """Find each participant's date gaps and flag those that imputation fills."""
    daily = daily_features(load_observations(spark, data_dir), sensors=sensors)
    return imputation.find_date_gaps(daily, max_gap_days)


def impute_daily_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
    max_gap_days: int | None = imputation.MAX_GAP_DAYS,
) -> DataFrame:
    """Generate five imputations of the main daily features.

    Also writes the imputation rates and unfilled gaps.
    """
    folder = output_folder(spark, out)
    observations = load_observations(spark, data_dir)
    daily = write_table(
        daily_features(observations, sensors=sensors), folder, "daily_all"
    )
    completed = imputation.impute_daily_features(daily, max_gap_days=max_gap_days)
    imputed = write_table(completed, folder, "imputed_features")
    write_table(imputation.compute_imputation_rates(imputed), folder, "imputed_shares")
    unfilled_gaps = imputation.find_date_gaps(daily, max_gap_days).where(
        "NOT is_filled"
    )
    write_table(unfilled_gaps.drop("is_filled"), folder, "unfilled_gaps")
    return imputed


def pooled_feature_means(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sensors: Sensors = SENSORS,
    max_gap_days: int | None = imputation.MAX_GAP_DAYS,
) -> DataFrame:
    """Pool cohort means across imputations. Standard errors include imputation uncertainty."""
    imputed = impute_daily_features(spark, data_dir, out, sensors, max_gap_days)
    return imputation.pool_feature_means(imputed)
