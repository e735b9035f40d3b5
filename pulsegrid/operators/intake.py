"""Ingestion monitoring. The aggregations take batch or streaming readings, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    timestamp_millis,
    unix_millis,
)

from pulsegrid.functions.time import HOUR_MS, window_start
from pulsegrid.operators.clean import (
    add_valid_zone,
    coerce_readings,
    coerce_time,
    filter_valid_time,
)
from pulsegrid.schema import DATA_TYPE, MEASURES, OPTIONAL_MEASURES, SERIES_KEY, TIME

STALE_AFTER_HOURS = 7 * 24


def file_ingestion_stats(readings: DataFrame) -> DataFrame:
    """Compute the row counts and time range of each export file."""
    return readings.groupBy("source_path", "batch_folder", *SERIES_KEY).agg(
        count("*").alias("n_rows"),
        count_if(col(TIME).isNull()).alias("n_untimed"),
        timestamp_millis(F.min(TIME)).alias("first_ts"),
        timestamp_millis(F.max(TIME)).alias("last_ts"),
    )


def hourly_ingestion_stats(readings: DataFrame) -> DataFrame:
    """Count rows per data type and UTC hour: in total, with no measures and with no valid zone."""
    df = add_valid_zone(coerce_readings(readings))
    measure_cols = [
        name for name in (*MEASURES, *OPTIONAL_MEASURES) if name in df.columns
    ]
    return df.groupBy(DATA_TYPE, window_start(TIME, HOUR_MS).alias("hour_start")).agg(
        count("*").alias("n_rows"),
        count_if(coalesce(*measure_cols).isNull()).alias("n_empty"),
        count_if(col("valid_zone").isNull()).alias("n_bad_zone"),
    )


def get_latest_deliveries(readings: DataFrame) -> DataFrame:
    """Return the latest timestamp per participant and data type, and the first download with it."""
    latest = F.min(struct((-col(TIME)).alias("age"), "batch_folder"))
    return (
        filter_valid_time(coerce_time(readings))
        .groupBy(*SERIES_KEY)
        .agg(
            timestamp_millis(-latest["age"]).alias("last_ts"),
            latest["batch_folder"].alias("last_batch"),
        )
    )


def flag_stale_sensors(
    deliveries: DataFrame, threshold_hours: float = STALE_AFTER_HOURS
) -> DataFrame:
    """Flag `get_latest_deliveries` rows that lag too far behind the cohort's latest timestamp."""
    cohort_latest_ms = deliveries.agg(F.max(unix_millis("last_ts"))).scalar()
    lag_hours = (cohort_latest_ms - unix_millis("last_ts")) / HOUR_MS
    return deliveries.withColumn("silent_hours", lag_hours).withColumn(
        "silent", col("silent_hours") > threshold_hours
    )
