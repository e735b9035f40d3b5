"""Data quality queries: validity, coverage, duplicates, late arrivals and agreement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsegrid.operators import beats, downloads, linking, quality, sketches
from pulsegrid.operators.clean import clean_observations
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.minutes import minute_signals
from pulsegrid.queries.inputs import (
    load_minute_table,
    load_observations,
    output_folder,
    load_readings,
)
from pulsegrid.schema import READING_KEY
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.sources.tables import read_table, write_table


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored and newly downloaded readings, returning one row per table and check."""
    return union_by_name(
        quality.validate_readings(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("readings", "new_readings")
    )


def qc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per participant and data type."""
    return quality.qc_counts(
        load_readings(spark, data_dir).select(*READING_KEY).distinct()
    )


def qc_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time span and days covered per participant and data type."""
    return quality.qc_coverage(
        clean_observations(read_table(spark, data_dir, "readings"))
    )


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after deduplicating overlapping downloads."""
    return downloads.dedupe_audit(load_readings(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reading keys and flag those with conflicting values."""
    return downloads.duplicate_keys(load_readings(spark, data_dir))


def download_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap and value conflicts between each pair of downloads."""
    return downloads.download_overlap(load_readings(spark, data_dir))


def download_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of readings to show how long daily summaries can still change."""
    download_metadata = read_table(spark, data_dir, "downloads")
    return downloads.download_lateness(
        load_readings(spark, data_dir), download_metadata
    )


def plausibility_audit(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Count the readings filtered out by the plausibility limits."""
    return quality.plausibility_audit(
        load_observations(spark, data_dir), sensors=sensors
    )


def recording_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in each sensor's readings."""
    return quality.recording_gaps(load_readings(spark, data_dir))


def step_counter_check(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Reconcile daily step sums with the watch's cumulative step counter."""
    return quality.step_counter_check(
        load_observations(spark, data_dir), sensor=sensors.steps
    )


def bbi_source_agreement(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Measure agreement between the standard and enhanced beat sensors."""
    return beats.bbi_source_agreement(
        load_observations(spark, data_dir), sensors=sensors
    )


def wear_agreement(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compare minute-based and beat-based wear time for each day."""
    observations = load_observations(spark, data_dir)
    signals = minute_signals(load_minute_table(spark, data_dir))
    return quality.wear_agreement(
        signals, beats.daily_beats(observations, sensors.beats)
    )


def link_renamed_folders(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Link folders of the same participant that were renamed between overlapping downloads."""
    observations = load_observations(spark, data_dir)
    readings = load_readings(spark, data_dir)
    return linking.link_renamed_folders(observations, readings, sensors.beats)


def approx_reading_quantiles(
    spark: SparkSession, data_dir: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Compute approximate quantiles of the raw values for checking the plausibility limits."""
    return sketches.approx_reading_quantiles(
        load_observations(spark, data_dir), sensors=sensors
    )


def approx_coverage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate participant, minute and reading counts per sensor and week from stored sketches."""
    coverage_sketches = sketches.coverage_sketches(load_readings(spark, data_dir))
    stored = write_table(
        coverage_sketches, output_folder(spark, out), "coverage_sketches"
    )
    return sketches.approx_coverage(stored)
