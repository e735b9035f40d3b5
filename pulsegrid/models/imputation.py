"""Multiple imputation of missing daily features, and pooling of results across the imputations.

On the square-root scale, daily features are modelled as cohort means plus participant random
effects plus daily residuals, both multivariate normal. A missing value is therefore conditioned on
the participant's other days and on the same day's other features, and a sensor with no data for a
participant is imputed from their other sensors. Each imputation refits the model on a Bayesian
bootstrap of the participants, so the imputations also reflect parameter uncertainty.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    log,
    pmod,
    regr_count,
    regr_sxy,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    var_samp,
    xxhash64,
)

from pulsegrid.operators.clean import drop_missing
from pulsegrid.schema import DAY_KEY, MAIN_FEATURES, PARTICIPANT
from pulsegrid.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Longer gaps are assumed to be time out of the study or the result of a device clock error.
MAX_GAP_DAYS = 28

_SCHEMA = (
    "participant_id string, date date, imputation int, feature string, "
    "value double, imputed boolean"
)
# Bounds that keep covariances invertible when features are constant or there are few participants.
_MIN_VARIANCE = 1e-9
_MIN_EIGENVALUE = 0.05


@dataclass(frozen=True)
class _ImputationModel:
    """Cohort means with between-participant and within-participant covariance matrices."""

    means: np.ndarray
    between: np.ndarray
    within: np.ndarray

    def complete(self, values: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Replace each NaN in one participant's day-by-feature matrix with a sampled value."""
        patterns, pattern_ids = np.unique(
            ~np.isnan(values), axis=0, return_inverse=True
        )
        groups = [
            (observed, pattern_ids == index) for index, observed in enumerate(patterns)
        ]
        precision = np.linalg.inv(self.between)
        weighted_residuals = np.zeros(len(self.means))
        for observed, rows in groups:
            weights = np.linalg.inv(self.within[np.ix_(observed, observed)])
            precision[np.ix_(observed, observed)] += rows.sum() * weights
            weighted_residuals[observed] += weights @ (values[rows] - self.means)[
                :, observed
            ].sum(axis=0)
        posterior_cov = np.linalg.inv(precision)
        participant_means = (
            self.means
            + posterior_cov @ weighted_residuals
            + _sample_gaussian_noise(posterior_cov, 1, rng)
        )
        # Sample unconditionally, then condition on the observed values with a regression update.
        completed = participant_means + _sample_gaussian_noise(
            self.within, len(values), rng
        )
        for observed, rows in groups:
            slopes = np.linalg.solve(
                self.within[np.ix_(observed, observed)], self.within[observed]
            )
            completed[rows] += (values - completed)[rows][:, observed] @ slopes
        return completed


def _sample_gaussian_noise(
    covariance: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    return (
        rng.standard_normal((count, len(covariance))) @ np.linalg.cholesky(covariance).T
    )


def _make_positive_definite(
    covariance: np.ndarray, min_variance: np.ndarray | float
) -> np.ndarray:
    """Make a covariance matrix positive definite when its entries come from different rows."""
    scale = np.sqrt(np.maximum(covariance.diagonal(), min_variance))
    correlation = np.clip(covariance / np.outer(scale, scale), -1, 1)
    np.fill_diagonal(correlation, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    return (
        (eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE))
        @ eigenvectors.T
        * np.outer(scale, scale)
    )


def find_date_gaps(
    daily: DataFrame, max_gap_days: int | None = MAX_GAP_DAYS
) -> DataFrame:
    """Return each participant's runs of missing dates as ``first_date``, ``last_date``, ``n_days``.

    ``is_filled`` is true for gaps of at most ``max_gap_days``; None disables the limit.
    """
    next_date = lead("date").over(Window.partitionBy(PARTICIPANT).orderBy("date"))
    n_days = date_diff("following", "date") - 1
    return (
        drop_missing(daily, "date")
        .withColumn("following", next_date)
        .where(n_days > 0)
        .select(
            PARTICIPANT,
            date_add("date", 1).alias("first_date"),
            date_sub("following", 1).alias("last_date"),
            n_days.cast("long").alias("n_days"),
            (lit(True) if max_gap_days is None else n_days <= max_gap_days).alias(
                "is_filled"
            ),
        )
    )


def compute_imputation_rates(imputed: DataFrame) -> DataFrame:
    """Return each participant's ``n_days`` and fraction of imputed values (``imputed_share``)."""
    return imputed.groupBy(PARTICIPANT).agg(
        count_distinct("date").alias("n_days"),
        avg(col("imputed").cast("int")).alias("imputed_share"),
    )


def impute_daily_features(
    daily: DataFrame,
    features: Sequence[str] = MAIN_FEATURES,
    imputations: int = 5,
    seed: int = 0,
    enrolment: DataFrame | None = None,
    max_gap_days: int | None = MAX_GAP_DAYS,
) -> DataFrame:
    """Return one row per participant, date, imputation and feature, with a non-null ``value``.

    All rows with a date are kept. Missing dates are added within each ``enrolment`` range
    (``first_date`` to ``last_date``). Without ``enrolment``, gaps of up to ``max_gap_days`` are
    filled; `find_date_gaps` also reports the unfilled ones. Observed values are copied unchanged
    into every imputation, and sampled values are clipped to the cohort's observed range. Features
    that are entirely null are omitted.
    """
    days = materialize(drop_missing(daily, "date").select(*DAY_KEY, *features), "days")
    date_ranges = (
        find_date_gaps(days, max_gap_days).where("is_filled")
        if enrolment is None
        else enrolment
    )
    dates = explode(sequence("first_date", "last_date")).alias("date")
    enrolled_dates = date_ranges.select(PARTICIPANT, dates).distinct()
    calendar = materialize(days.join(enrolled_dates, list(DAY_KEY), "full"), "calendar")
    value_ranges = calendar.agg(
        *(array(F.min(name), F.max(name)) for name in features)
    ).first()
    feature_bounds = {
        name: bounds
        for name, bounds in zip(features, value_ranges)
        if bounds[0] is not None
    }
    if not feature_bounds:
        return daily.sparkSession.createDataFrame([], _SCHEMA)
    names, (low, high) = list(feature_bounds), np.transpose(
        list(feature_bounds.values())
    )
    models = _fit(calendar, names, imputations, seed)

    def impute_participant(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        observed = pdf[names].to_numpy(dtype=float)
        is_missing = np.isnan(observed)
        rng = np.random.default_rng([seed, *hashlib.sha256(key[0].encode()).digest()])
        sqrt_values = np.sign(observed) * np.sqrt(np.abs(observed))
        draws = np.stack([model.complete(sqrt_values, rng) for model in models])
        values = np.where(
            is_missing, np.clip(draws * np.abs(draws), low, high), observed
        )
        index = pd.MultiIndex.from_product(
            [key, range(1, imputations + 1), pdf["date"], names],
            names=[PARTICIPANT, "imputation", "date", "feature"],
        )
        is_imputed = np.broadcast_to(is_missing, values.shape)
        return index.to_frame(index=False).assign(
            value=values.ravel(), imputed=is_imputed.ravel()
        )

    return calendar.groupBy(PARTICIPANT).applyInPandas(impute_participant, _SCHEMA)


def _fit(
    calendar: DataFrame, names: Sequence[str], imputations: int, seed: int
) -> list[_ImputationModel]:
    """Fit one model per imputation using the method of moments."""
    n_features = len(names)
    means = np.zeros((imputations, n_features))
    cov_of_means, raw_within_cov, noise_factor = np.zeros(
        (3, imputations, n_features, n_features)
    )
    for row in _weighted_moments(calendar, names, imputations, seed).collect():
        indices = row.imputation, [row.a, row.b], [row.b, row.a]
        cov_of_means[indices], raw_within_cov[indices], noise_factor[indices] = (
            row.spread,
            row.within,
            row.blur,
        )
        if row.a == row.b:
            means[row.imputation, row.a] = row.mean
    models = []
    for index in range(imputations):
        within_cov = _make_positive_definite(raw_within_cov[index], _MIN_VARIANCE)
        # The covariance of participant means includes day-level sampling noise, so subtract it.
        noise_cov = within_cov * noise_factor[index]
        between_cov = _make_positive_definite(
            cov_of_means[index] - noise_cov, noise_cov.diagonal()
        )
        models.append(_ImputationModel(means[index], between_cov, within_cov))
    return models


def _weighted_moments(
    calendar: DataFrame, names: Sequence[str], imputations: int, seed: int
) -> DataFrame:
    """Compute covariances of participant means and of residuals per imputation and feature pair."""
    sqrt_cols = [signum(name) * sqrt(F.abs(name)) for name in names]
    feature_pairs = [
        struct(lit(a), lit(b), sqrt_cols[a], sqrt_cols[b])
        for a, b in combinations_with_replacement(range(len(names)), 2)
    ]
    n_complete_pairs = regr_count("x", "y")
    participant_moments = (
        calendar.select(
            PARTICIPANT, inline(array(*feature_pairs)).alias("a", "b", "x", "y")
        )
        .groupBy(PARTICIPANT, "a", "b")
        .agg(
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            regr_sxy("x", "y").alias("products"),
            greatest(n_complete_pairs - 1, lit(0)).alias("freedom"),
            try_divide(n_complete_pairs, F.count("x") * F.count("y")).alias("blur"),
        )
        .dropna(subset=["mean_x", "mean_y"])
    )
    n_buckets = 1 << 52
    hash_bucket = pmod(xxhash64(PARTICIPANT, "imputation", lit(seed)), lit(n_buckets))
    uniform = (hash_bucket + 0.5) / n_buckets
    weight = col("weight")
    x = col("mean_x")
    y = col("mean_y")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return (
        participant_moments.withColumn(
            "imputation", explode(lit(list(range(imputations))))
        )
        .withColumn("weight", -log(uniform))
        .groupBy("imputation", "a", "b")
        .agg(
            weighted_mean(x).alias("mean"),
            (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)).alias(
                "spread"
            ),
            try_divide(
                weighted_mean(col("products")), weighted_mean(col("freedom"))
            ).alias("within"),
            weighted_mean(col("blur")).alias("blur"),
        )
        .fillna({"within": 0.0})
    )


def pool_feature_means(imputed: DataFrame) -> DataFrame:
    """Pool each feature's cohort mean across imputations using Rubin's rules.

    Participants are weighted equally. ``std_error`` covers both sampling and imputation variance,
    and ``missing_information`` is the fraction of the total variance due to imputation.
    """
    sampling_variance = avg("variance")
    imputation_variance = var_samp("estimate") * (1 + 1 / F.count("*"))
    return (
        imputed.groupBy("feature", "imputation", PARTICIPANT)
        .agg(avg("value").alias("own_mean"))
        .groupBy("feature", "imputation")
        .agg(
            F.count("*").alias("n_participants"),
            avg("own_mean").alias("estimate"),
            (var_samp("own_mean") / F.count("*")).alias("variance"),
        )
        .groupBy("feature")
        .agg(
            F.max("n_participants").alias("n_participants"),
            avg("estimate").alias("mean"),
            sqrt(sampling_variance + imputation_variance).alias("std_error"),
            try_divide(
                imputation_variance, sampling_variance + imputation_variance
            ).alias("missing_information"),
        )
    )
