"""Soft domain classification with naive Bayes over hashed words, using DataFrame operations."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from pulsegrid.llm.documents import sample_labels, stored, text_or_empty, split_words

UNLABELLED = "unlabelled"

_PRIOR_COUNT = 0.5
# Models with up to this many doubles are broadcast. Larger ones use a regular join.
MAX_BROADCAST_VALUES = 1 << 23


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model: domain log priors and per-bucket ``log_likelihoods`` in that order."""

    log_priors: dict[str, float]
    buckets: DataFrame
    n_buckets: int

    def memberships(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` for each distinct value of ``keys``.

        Rows with the same keys must have the same text. The words of a text are far from
        independent, so their log likelihood is damped to grow with the square root of the word
        count. A text without words gets the priors.
        """
        domain_indices = range(len(self.log_priors))
        can_broadcast = self.n_buckets * len(domain_indices) <= MAX_BROADCAST_VALUES
        sums_df = (
            rows.select(
                *keys,
                posexplode_outer(split_words(text_or_empty())).alias("at", "word"),
            )
            .withColumn("bucket", _bucket(self.n_buckets))
            .join(
                broadcast(self.buckets) if can_broadcast else self.buckets,
                "bucket",
                "left",
            )
            .groupBy(*keys)
            .agg(
                count_if(coalesce("at", lit(0)) == 0).alias("n_rows"),
                count("word").alias("all_tokens"),
                *(
                    F.sum(col("log_likelihoods")[i]).alias(f"sum_{i}")
                    for i in domain_indices
                ),
            )
            .withColumn("n_tokens", expr("all_tokens div n_rows"))
        )
        damping = expr("n_rows * sqrt(greatest(n_tokens, 1))")
        scores = {
            f"score_{i}": log_prior + coalesce(f"sum_{i}", lit(0.0)) / damping
            for i, log_prior in enumerate(self.log_priors.values())
        }
        odds = {
            f"odds_{i}": exp(col(f"score_{i}") - col("best")) for i in domain_indices
        }
        posteriors = array(*(col(name) / col("total") for name in odds))
        return (
            sums_df.withColumns(scores)
            .withColumn("best", array_max(array(*scores)))
            .withColumns(odds)
            .withColumn("total", sum(map(col, odds)))
            .select(*keys, "n_rows", "n_tokens", posteriors.alias("posteriors"))
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    n_buckets: int = 1 << 16,
) -> DomainClassifier:
    """Fit on the texts of at most ``max_labels`` rows of ``labels`` (``doc_id``, ``domain``).

    Null labels are ignored. If there are no labels, the only domain is `UNLABELLED`.
    """
    labels = labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    sample_df = sample_labels(labels, max_labels)
    label_counts = dict(sorted(sample_df.groupBy("domain").count().collect())) or {
        UNLABELLED: 1
    }
    words_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    words_df = words_df.select(
        "domain", explode(split_words(text_or_empty())).alias("word")
    )
    counts_by_domain = array(
        *(count_if(col("domain") == domain) for domain in label_counts)
    )
    counts_df = words_df.groupBy(_bucket(n_buckets).alias("bucket")).agg(
        counts_by_domain.alias("counts")
    )
    counts_df = stored(counts_df, "domain-words")

    smoothed = [col("counts")[i] + _PRIOR_COUNT for i in range(len(label_counts))]
    totals = counts_df.agg(*map(F.sum, smoothed)).first()
    log_likelihoods = array(
        *(log(n / (total or 1)) for n, total in zip(smoothed, totals))
    )
    return DomainClassifier(
        {
            domain: math.log(n / sum(label_counts.values()))
            for domain, n in label_counts.items()
        },
        counts_df.select("bucket", log_likelihoods.alias("log_likelihoods")),
        n_buckets,
    )


def _bucket(n_buckets: int) -> Column:
    return when(col("word").isNotNull(), pmod(xxhash64("word"), lit(n_buckets)))
