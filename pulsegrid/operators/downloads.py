"""Audit downloads for overlap, conflicts and late arrivals. Inputs must not be deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from pulsegrid.functions.numeric import count_distinct_with_null
from pulsegrid.functions.sql import alias_columns
from pulsegrid.functions.time import HOUR_MS, bucket
from pulsegrid.operators.clean import filter_valid_time
from pulsegrid.operators.combine import semi_join
from pulsegrid.operators.dedupe import first_copies
from pulsegrid.operators.ordering import add_rank, exact_quantiles
from pulsegrid.schema import MEASURES, PARTICIPANT, READING_KEY, SERIES_KEY, TIME
from pulsegrid.session import materialize

_HOUR_MICROS = HOUR_MS * 1000


def dedupe_audit(readings: DataFrame) -> DataFrame:
    """Count rows before and after deduplication, per participant and data type."""
    rows_after = count_distinct_with_null(TIME)
    row_counts = readings.groupBy(*SERIES_KEY).agg(
        count("*").alias("rows_before"),
        rows_after.alias("rows_after"),
        (count("*") - rows_after).alias("rows_removed"),
    )
    # A second distinct count in the same aggregation would triple every row before the shuffle.
    download_counts = readings.groupBy(*SERIES_KEY).agg(
        count_distinct("batch_folder").alias("n_downloads")
    )
    return row_counts.join(download_counts, list(SERIES_KEY))


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """Summarize duplicated reading keys. ``n_versions > 1`` means their measures conflict."""
    group_key = [TIME, *SERIES_KEY]
    aggregates = alias_columns(
        n_rows="sum(n_rows)",
        n_downloads="bigint(size(array_distinct(flatten(collect_set(batches)))))",
        n_versions="count(*)",
        kept_batch="min(array_min(batches))",
    )
    return (
        semi_join(readings, _find_duplicated_keys(readings))
        .groupBy(*group_key, *MEASURES)
        .agg(*alias_columns(n_rows="count(*)", batches="collect_set(batch_folder)"))
        .groupBy(*group_key)
        .agg(*aggregates)
        .select(*READING_KEY, "n_rows", "n_downloads", "n_versions", "kept_batch")
    )


def _find_duplicated_keys(readings: DataFrame) -> DataFrame:
    """Return the reading keys that occur more than once. Most keys are unique."""
    return readings.groupBy(*READING_KEY).count().where("count > 1").drop("count")


def download_overlap(readings: DataFrame) -> DataFrame:
    """Count shared readings, their participants and conflicts per pair of overlapping downloads.

    Each reading is reduced to a pattern: which downloads contain it and which of them agree. Whole
    files share a pattern, so pairs are generated from pattern counts, not individual readings.
    """
    versions = first_copies(
        semi_join(filter_valid_time(readings), _find_duplicated_keys(readings)),
        within=["batch_folder"],
    )
    version = struct("batch_folder", struct(*MEASURES).alias("measures"))
    measures = col("versions.measures")
    pattern_counts = (
        versions.groupBy(TIME, *SERIES_KEY)
        .agg(sort_array(collect_list(version)).alias("versions"))
        .where(size("versions") > 1)
        .groupBy(
            PARTICIPANT,
            col("versions.batch_folder").alias("batches"),
            transform(measures, lambda x: array_position(measures, x)).alias(
                "variants"
            ),
        )
        .count()
    )
    is_conflict = get("variants", "a") != get("variants", "b")
    return (
        pattern_counts.select("*", posexplode("batches").alias("b", "batch_b"))
        .select("*", posexplode(F.slice("batches", 1, "b")).alias("a", "batch_a"))
        .groupBy("batch_a", "batch_b")
        .agg(
            F.sum("count").alias("n_shared"),
            count_distinct(PARTICIPANT).alias("n_participants"),
            F.sum(when(is_conflict, col("count")).otherwise(0)).alias("n_differing"),
        )
    )


def download_lateness(readings: DataFrame, downloads: DataFrame) -> DataFrame:
    """Compute arrival lag statistics for the readings first seen in each download.

    A reading is late if it was recorded before the previous download but was not included in it.
    """
    ranked_downloads = add_rank(downloads, ["downloaded_at", "batch_folder"], "turn")
    download_micros = unix_micros(col("downloaded_at").cast("timestamp"))
    previous_downloads = ranked_downloads.select(
        (col("turn") + 1).alias("turn"), download_micros.alias("previous_micros")
    )
    arrivals = materialize(
        filter_valid_time(readings)
        .join(ranked_downloads.select("batch_folder", "turn"), "batch_folder")
        .groupBy(*READING_KEY)
        .agg(F.min("turn").alias("turn"))
        .select("turn", (col(TIME) * 1000).alias("micros")),
        "arrivals",
    )
    arrival_stats = (
        arrivals.join(previous_downloads, "turn", "left")
        .groupBy("turn")
        .agg(
            count("*").alias("n_arrived"),
            count_if(col("micros") < col("previous_micros")).alias("n_late"),
            F.min("micros").alias("oldest"),
        )
    )
    hour_bucket = bucket("micros", _HOUR_MICROS)
    medians = exact_quantiles(
        arrivals, ["turn"], "micros", {"median": 0.5}, ranges=hour_bucket
    )

    def hours_since(micros_col: str) -> Column:
        return (download_micros - col(micros_col)) / _HOUR_MICROS

    return (
        ranked_downloads.join(arrival_stats, "turn", "left")
        .join(medians, "turn", "left")
        .fillna(0, ["n_arrived", "n_late"])
        .select(
            "batch_folder",
            "downloaded_at",
            "n_arrived",
            "n_late",
            hours_since("median").alias("median_lag_hours"),
            hours_since("oldest").alias("max_lag_hours"),
        )
    )
