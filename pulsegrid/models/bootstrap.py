"""Confidence intervals for cohort means using a participant-level cluster bootstrap."""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    percentile,
    sort_array,
    sqrt,
    transform,
    when,
)

from pulsegrid.operators.clean import drop_missing
from pulsegrid.operators.ordering import add_rank
from pulsegrid.operators.reports import melt
from pulsegrid.schema import MAIN_FEATURES, PARTICIPANT
from pulsegrid.session import materialize, register_module_by_value

register_module_by_value(__name__)


def bootstrap_cohort_means(
    daily: DataFrame,
    features: Sequence[str] = MAIN_FEATURES,
    resamples: int = 4000,
    seed: int = 0,
    bucket_size: int = 1000,
) -> DataFrame:
    """Compute each feature's mean, standard error and 95% confidence interval over dated rows.

    A participant's days are correlated, so participants are resampled with all their days. Sums are
    computed in a fixed order, so results are exactly reproducible regardless of input partitioning.
    """
    values = melt(drop_missing(daily, "date"), [PARTICIPANT], features, "feature")
    participants = materialize(
        drop_missing(values, "value")
        .groupBy("feature", PARTICIPANT)
        .agg(
            _array_sum(_collect_sorted("value")).alias("total"),
            count("*").alias("n_days"),
        ),
        "participants",
    )
    means = (
        _resample(participants, resamples, seed, bucket_size)
        .groupBy("feature", "resample")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum("n_participants").alias("n_participants"),
            (_array_sum(_collect_sorted("total")) / F.sum("n_days")).alias("mean"),
        )
    )
    is_original = col("resample") == 0
    bootstrap_means = col("drawn")
    resample_mean = when(~is_original, col("mean"))
    # Centre on the cohort mean first, so that identical means give a variance of exactly 0.
    deviations = transform(bootstrap_means, lambda mean: mean - col("mean"))
    sum_squares = _array_sum(
        transform(deviations, lambda deviation: deviation * deviation)
    )
    variance = (sum_squares - F.pow(_array_sum(deviations), 2) / resamples) / (
        resamples - 1
    )
    cohort_cols = ["n_days", "n_participants", "mean"]
    return (
        means.groupBy("feature")
        .agg(
            *(F.max(when(is_original, col(name))).alias(name) for name in cohort_cols),
            _collect_sorted(resample_mean).alias("drawn"),
            percentile(resample_mean, 0.025).alias("ci_low"),
            percentile(resample_mean, 0.975).alias("ci_high"),
        )
        .withColumn("std_error", sqrt(greatest(variance, lit(0.0))))
        .select("feature", *cohort_cols, "std_error", "ci_low", "ci_high")
    )


def _collect_sorted(value: Column | str) -> Column:
    """Collect values into a sorted array, bounded by the number of dates, buckets or resamples."""
    return sort_array(collect_list(value))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _resample(
    participants: DataFrame, resamples: int, seed: int, bucket_size: int
) -> DataFrame:
    """Compute partial sums per participant bucket and resample. Resample 0 is the original cohort.

    Sampling with replacement factors exactly into two stages: allocating draws to buckets, then
    sampling within each bucket. Buckets are rank ranges, so each derives its allocation from the
    seed and cohort size alone. Buckets are processed independently, and retries are deterministic.
    """
    ranked = add_rank(participants, ["feature", PARTICIPANT], "rank")
    rank_bounds = ranked.groupBy("feature").agg(F.min("rank"), F.max("rank")).collect()
    ranks = {feature: range(first, last + 1) for feature, first, last in rank_bounds}
    bucketed = ranked.withColumn("bucket", expr(f"rank DIV {bucket_size}"))

    def resample_bucket(key: tuple, bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        feature, bucket = key
        entropy = [seed, zlib.crc32(feature.encode())]
        n_draws = sample_bucket_counts(
            ranks[feature], int(bucket), bucket_size, resamples, entropy
        )
        weights = np.random.default_rng([*entropy, 0, bucket]).multinomial(
            n_draws, np.full(len(bucket_pdf), 1 / len(bucket_pdf))
        )
        weights = np.vstack([np.ones_like(weights[0]), weights])
        totals = bucket_pdf.sort_values(PARTICIPANT)[["total", "n_days"]]
        sums = {
            name: (weights * column.to_numpy()).sum(axis=1)
            for name, column in totals.items()
        }
        return pd.DataFrame(sums).assign(
            n_participants=weights.sum(axis=1),
            feature=feature,
            resample=np.arange(len(weights)),
        )

    schema = (
        "feature string, resample long, total double, n_days long, n_participants long"
    )
    return bucketed.groupBy("feature", "bucket").applyInPandas(resample_bucket, schema)


def sample_bucket_counts(
    ranks: range, bucket: int, bucket_size: int, resamples: int, entropy: list[int]
) -> np.ndarray:
    """Sample the number of draws from ``ranks`` allocated to ``bucket`` in each resample.

    The bucket range is repeatedly bisected, with a binomial split of the draws at each level.
    Buckets that share a split use the same seed, so their counts sum to the total even though each
    computes only its own path through the tree.
    """
    n_draws = np.full(resamples, len(ranks))
    while (first := ranks[0] // bucket_size) < (last := ranks[-1] // bucket_size):
        middle = (first + last + 1) // 2
        lower_ranks = range(ranks.start, middle * bucket_size)
        rng = np.random.default_rng([*entropy, 1, middle])
        n_lower = rng.binomial(n_draws, len(lower_ranks) / len(ranks))
        if bucket < middle:
            ranks, n_draws = lower_ranks, n_lower
        else:
            ranks = range(lower_ranks.stop, ranks.stop)
            n_draws = n_draws - n_lower
    return n_draws
