"""Cohort analyses of the daily tables. Window partitions hold at most one row per date."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    first,
    inline,
    lit,
    stddev,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from pulsegrid.functions.frames import running_count, cumulative_frame
from pulsegrid.functions.sql import alias_columns
from pulsegrid.functions.time import bucket, epoch_day_to_date
from pulsegrid.operators.clean import drop_missing
from pulsegrid.operators.reports import VALID_DAY_PERCENT, is_valid_day, melt
from pulsegrid.operators.sequences import fill_missing_positions
from pulsegrid.schema import DAY_KEY, MAIN_FEATURES, PARTICIPANT, WEAR_PERCENT

# A baseline with a smaller standard deviation is treated as constant and yields a null z-score.
_MIN_BASELINE_SD = 1e-9


def build_study_calendar(daily: DataFrame) -> DataFrame:
    """Drop null dates and fill gaps in each participant's date range with rows of nulls.

    ``study_day`` is the number of days since the participant's first date, starting at 0.
    """
    dated_rows = (
        drop_missing(daily, "date").withColumn("day", unix_date("date")).drop("date")
    )
    first_day = first("day").over(
        cumulative_frame(Window.partitionBy(PARTICIPANT).orderBy("day"))
    )
    return (
        fill_missing_positions(dated_rows, [PARTICIPANT], "day")
        .withColumns(
            {"date": epoch_day_to_date("day"), "study_day": col("day") - first_day}
        )
        .drop("day")
    )


def wear_calendar(adherence: DataFrame) -> DataFrame:
    """Return the wear percentage for each `build_study_calendar` date, or 0 if it has no data."""
    return build_study_calendar(adherence.select(*DAY_KEY, WEAR_PERCENT)).fillna(
        {WEAR_PERCENT: 0.0}
    )


def valid_day_features(
    daily: DataFrame, min_percent: float = VALID_DAY_PERCENT
) -> DataFrame:
    """Summarize each participant's valid days: count, longest streak and feature means."""
    mean_features = {
        "steps_mean": "steps_sumsteps_24hr",
        "hr_mean": "hr_mean_24hr",
        "rmssd_mean": "hrv_rmssd_24hr",
        "stress_mean": "stress_mean_24hr",
    }
    is_valid = is_valid_day(min_percent)
    # Gaps and islands: the date minus the running count of valid days is constant within a streak.
    window = Window.partitionBy(PARTICIPANT).orderBy("date")
    streak_id = when(is_valid, unix_date("date") - running_count(is_valid, window))
    return (
        drop_missing(daily, "date")
        .withColumn("streak", streak_id)
        .withColumn(
            "length", count("streak").over(Window.partitionBy(PARTICIPANT, "streak"))
        )
        .groupBy(PARTICIPANT)
        .agg(
            count("*").alias("n_days"),
            count("streak").alias("n_valid_days"),
            F.max("length").alias("longest_valid_streak"),
            *(
                avg(when(is_valid, col(feature))).alias(name)
                for name, feature in mean_features.items()
            ),
        )
    )


def adherence_by_study_week(
    adherence: DataFrame, min_percent: float = VALID_DAY_PERCENT
) -> DataFrame:
    """Aggregate wear time and retention by week since each participant's first day."""
    weekly_stats = (
        wear_calendar(adherence)
        .groupBy(*alias_columns(study_week="int(study_day DIV 7) + 1"))
        .agg(
            count_if(col("study_day") == bucket("study_day", 7) * 7).alias(
                "n_participants"
            ),
            count("*").alias("n_days"),
            count_if(is_valid_day(min_percent)).alias("n_valid_days"),
            avg(WEAR_PERCENT).alias("mean_wear_pct"),
        )
    )
    n_enrolled = (
        drop_missing(adherence, "date").agg(count_distinct(PARTICIPANT)).scalar()
    )
    return weekly_stats.select(
        "study_week",
        "n_participants",
        (col("n_participants") * 100 / n_enrolled).alias("retention_pct"),
        "n_days",
        "n_valid_days",
        "mean_wear_pct",
    )


def rolling_baselines(
    daily: DataFrame, features: Sequence[str] = MAIN_FEATURES, lookback_days: int = 14
) -> DataFrame:
    """Compute daily feature z-scores against the participant's preceding ``lookback_days`` days."""
    feature_values = melt(drop_missing(daily, "date"), DAY_KEY, features, "feature")
    window = Window.partitionBy(PARTICIPANT, "feature").orderBy(unix_date("date"))
    baseline_window = window.rangeBetween(-lookback_days, -1)
    baseline_sd = col("baseline_sd")
    z_score = when(
        baseline_sd >= _MIN_BASELINE_SD,
        (col("value") - col("baseline_mean")) / baseline_sd,
    )
    return (
        drop_missing(feature_values, "value")
        .withColumns(
            {
                "n_baseline": count("value").over(baseline_window),
                "baseline_mean": avg("value").over(baseline_window),
                "baseline_sd": stddev("value").over(baseline_window),
            }
        )
        .withColumn("z_score", z_score)
    )


def feature_correlations(
    daily: DataFrame, features: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over the days where both features are present.

    ``pooled_r`` pools the days of all participants. ``within_r`` first subtracts each
    participant's means, giving the within-participant correlation.
    """
    pair_key = ["feature_a", "feature_b"]
    pairs = list(combinations(features, 2))
    pair_structs = array(
        *(
            struct(lit(a), lit(b), a, b).cast(
                "struct<feature_a:string,feature_b:string,a:double,b:double>"
            )
            for a, b in pairs
        )
    )
    window = Window.partitionBy(PARTICIPANT, *pair_key)

    def subtract_mean(name: str) -> Column:
        has_variance = F.min(name).over(window) < F.max(name).over(window)
        return when(has_variance, col(name) - avg(name).over(window)).otherwise(0.0)

    correlations = (
        drop_missing(daily, "date")
        .select(*DAY_KEY, inline(pair_structs))
        .dropna(subset=["a", "b"])
        .withColumns(
            {
                "own_a": subtract_mean("a"),
                "own_b": subtract_mean("b"),
                "first_date": F.min("date").over(window),
            }
        )
        .groupBy(*pair_key)
        .agg(
            count("*").alias("n_days"),
            count_if(col("date") == col("first_date")).alias("n_participants"),
            _pearson("a", "b").alias("pooled_r"),
            _pearson("own_a", "own_b").alias("within_r"),
        )
    )
    all_pairs = daily.sparkSession.range(1).select(
        inline(array(*(struct(lit(a), lit(b)) for a, b in pairs))).alias(*pair_key)
    )
    return all_pairs.join(correlations, pair_key, "left").fillna(
        0, ["n_days", "n_participants"]
    )


def _pearson(a: str, b: str) -> Column:
    """Build a correlation aggregate that is null for a constant column, where ``corr`` fails."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))
