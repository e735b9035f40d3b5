"""Aggregations for the loading report and the daily-summaries report."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    median,
    sequence,
    try_divide,
    when,
)

from pulsegrid.functions.numeric import count_distinct_with_null, percent, sum_or_zero
from pulsegrid.functions.sql import alias_columns
from pulsegrid.operators.clean import drop_missing
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.ordering import exact_quantiles, rank_by_count
from pulsegrid.schema import DATA_TYPE, DETAILED_TABLES, PARTICIPANT, WEAR_PERCENT

VALID_DAY_PERCENT = 70
DAILY_BINS = 40
PARTICIPANT_BINS = 30
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

OVERVIEW_METRICS = {
    "Rows (participant-days)": "count(*)",
    "Participants": f"count(DISTINCT {PARTICIPANT})",
    "First date": "min(date)",
    "Last date": "max(date)",
}

# Maps each reported variable of the simple daily table to the name of its median metric.
REPORTED_VARIABLES = {
    "steps_sum_24hr": "median_steps",
    "hr_mean_24hr": "median_hr",
    "stress_mean_24hr": "median_stress",
    "n_nonmissing_bbi": "median_bbi_rows",
}


def is_valid_day(min_percent: float = VALID_DAY_PERCENT) -> Column:
    """Return whether the day has enough wear time for its features to be valid; never null."""
    return coalesce(col(WEAR_PERCENT) >= min_percent, lit(False))


def _columns_to_map(columns: Sequence[str]) -> Column:
    names = lit(list(columns)).cast("array<string>")
    return map_from_arrays(names, array(*columns).cast("array<double>"))


def melt(
    table: DataFrame, keys: Sequence[str], columns: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot ``columns`` to long format, with names in ``var_name`` and doubles in ``value``."""
    return table.select(
        *keys, explode(_columns_to_map(columns)).alias(var_name, "value")
    )


def load_overview(counts: DataFrame, n_columns: int) -> DataFrame:
    """Summarize the size of a unioned table from its row counts per participant and data type."""
    totals = {
        "Rows": sum_or_zero("n_rows"),
        "Columns": lit(n_columns).cast("long"),
        "Participants": count_distinct(PARTICIPANT),
        "Data types": count_distinct(DATA_TYPE),
    }
    items = (
        counts.agg(*totals.values()).toDF(*totals).unpivot([], None, "item", "value")
    )
    return items.withColumn(
        "sort_order", array_position(lit(list(totals)), col("item"))
    )


def rows_per_participant(counts: DataFrame) -> DataFrame:
    """Return ``n_rows`` per participant, ranked in descending order."""
    totals = counts.groupBy(PARTICIPANT).agg(F.sum("n_rows").alias("n_rows"))
    return rank_by_count(totals, "n_rows", PARTICIPANT)


def participants_per_type(counts: DataFrame) -> DataFrame:
    """Return ``n_participants`` per data type, ranked in descending order."""
    totals = counts.groupBy(DATA_TYPE).agg(count("*").alias("n_participants"))
    return rank_by_count(totals, "n_participants", DATA_TYPE)


def daily_overview(daily: DataFrame) -> DataFrame:
    """Return the size and date range of a daily table as string-valued metrics."""
    metrics = daily.agg(
        *alias_columns(
            **{name: f"string({sql})" for name, sql in OVERVIEW_METRICS.items()}
        )
    )
    return metrics.unpivot([], None, "metric", "value")


def days_per_participant(daily: DataFrame) -> DataFrame:
    """Return ``n_days`` per participant, counting null as a distinct date."""
    return daily.groupBy(PARTICIPANT).agg(
        count_distinct_with_null("date").alias("n_days")
    )


def count_valid_days(
    adherence: DataFrame, min_percent: float = VALID_DAY_PERCENT
) -> DataFrame:
    """Return ``n_valid_days`` per participant, which may be 0."""
    n_valid = count_if(is_valid_day(min_percent))
    return adherence.groupBy(PARTICIPANT).agg(n_valid.alias("n_valid_days"))


def participant_day_counts(
    simple_daily: DataFrame, adherence: DataFrame | None
) -> DataFrame:
    """Count observed and valid days per participant.

    A count is null if the participant is absent from its source table.
    """
    observed_days = days_per_participant(simple_daily)
    if adherence is None:
        return observed_days
    return observed_days.join(count_valid_days(adherence), PARTICIPANT, "full")


def _get_reported_columns(simple_daily: DataFrame) -> list[str]:
    return [name for name in REPORTED_VARIABLES if name in simple_daily.columns]


def participant_medians(simple_daily: DataFrame) -> DataFrame:
    """Compute each participant's exact median of every reported variable that has a value.

    Each median buffers at most one value per calendar date.
    """
    metrics = [REPORTED_VARIABLES[name] for name in _get_reported_columns(simple_daily)]
    long_df = melt(
        simple_daily.withColumnsRenamed(REPORTED_VARIABLES),
        [PARTICIPANT],
        metrics,
        "metric",
    )
    return (
        drop_missing(long_df, "value")
        .groupBy(PARTICIPANT, "metric")
        .agg(median("value").alias("value"))
    )


def _pad_missing_statistics(names: Sequence[str], statistics: DataFrame) -> DataFrame:
    """Reindex ``statistics`` by ``names`` on its first column, with nulls for missing names."""
    join_key = statistics.columns[0]
    names_df = statistics.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(names)))
    )
    return names_df.toDF(join_key).join(statistics, join_key, "left")


def missingness(simple_daily: DataFrame) -> DataFrame:
    """Compute the null count and percentage of each reported variable in the simple daily table."""
    names = _get_reported_columns(simple_daily)
    counts = simple_daily.agg(*map(count, ["*", *names])).toDF("n_days", *names)
    n_nonmissing = col("value").cast("long")
    return melt(counts, ["n_days"], names, "variable").select(
        "variable",
        n_nonmissing.alias("n_nonmissing"),
        (col("n_days") - n_nonmissing).alias("n_missing"),
        percent("n_days - value", "n_days").alias("pct_missing"),
    )


def describe_features(
    daily: DataFrame, features_by_table: Mapping[str, Sequence[str]] = DETAILED_TABLES
) -> DataFrame:
    """Compute counts, range, mean and exact quartiles for each feature of a combined daily table.

    Statistics are scoped to the feature's source table, so days that appear only in other tables
    do not count as missing.
    """
    entries_per_table = [
        when(coalesce(*columns).isNotNull(), map_entries(_columns_to_map(columns)))
        for columns in features_by_table.values()
    ]
    entries = flatten(array_compact(array(*entries_per_table)))
    long_df = daily.select(inline(entries).alias("feature", "value"))
    feature_stats = long_df.groupBy("feature").agg(
        count("value").alias("n_present"),
        (count("*") - count("value")).alias("n_missing"),
        F.min("value").alias("min"),
        avg("value").alias("mean"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long_df, ["feature"], "value", _QUARTILES)
    return (
        _pad_missing_statistics(list(chain(*features_by_table.values())), feature_stats)
        .join(quartiles, "feature", "left")
        .fillna(0, ["n_present", "n_missing"])
        .select(
            "feature",
            "n_present",
            "n_missing",
            "min",
            "q1",
            "median",
            "mean",
            "q3",
            "max",
        )
    )


def histogram(long_df: DataFrame, n_bins: int) -> DataFrame:
    """Count each ``variable``'s ``value`` in equal-width bins, including empty bins.

    The first bin is centred on the minimum and the last on the maximum; bins are closed on the
    right. A constant variable has one bin. The input is scanned more than once.
    """
    nonmissing_df = drop_missing(long_df, "value")
    bin_aggs = alias_columns(
        low="min(value)" if n_bins > 1 else "(min(value) + max(value)) / 2",
        width=f"(max(value) - min(value)) / {max(n_bins - 1, 1)}",
    )
    # Safe to broadcast: one row per variable (a column name), so it does not grow with the data.
    bin_params = nonmissing_df.groupBy("variable").agg(*bin_aggs)
    low = col("low")
    width = col("width")
    index = col("bin")
    assigned_bin = greatest(ceil(try_divide(col("value") - low, width) - 0.5), lit(0))
    counts = (
        nonmissing_df.join(broadcast(bin_params), "variable")
        .groupBy("variable", assigned_bin.cast("int").alias("bin"))
        .count()
    )
    all_bins = sequence(lit(0), when(width > 0, n_bins - 1).otherwise(0))
    return (
        bin_params.withColumn("bin", explode(all_bins))
        .join(counts, ["variable", "bin"], "left")
        .select(
            "variable",
            "bin",
            (low + (index - 0.5) * width).alias("lower"),
            (low + (index + 0.5) * width).alias("upper"),
            coalesce("count", lit(0)).alias("n"),
        )
    )


def daily_histograms(simple_daily: DataFrame, adherence: DataFrame | None) -> DataFrame:
    """Build histograms of participant-days for each reported variable and for wear percentage."""
    long_dfs = [melt(simple_daily, [], _get_reported_columns(simple_daily), "variable")]
    if adherence is not None:
        long_dfs.append(melt(adherence, [], [WEAR_PERCENT], "variable"))
    return histogram(union_by_name(long_dfs), DAILY_BINS)


def participant_histograms(day_counts: DataFrame, medians: DataFrame) -> DataFrame:
    """Build histograms of participants from `participant_day_counts` and `participant_medians`."""
    long_counts = melt(day_counts, [], day_counts.drop(PARTICIPANT).columns, "variable")
    long_medians = medians.select(col("metric").alias("variable"), "value")
    return histogram(union_by_name([long_counts, long_medians]), PARTICIPANT_BINS)
