"""Importance resampling of a corpus to match a target text distribution (Xie et al., 2023).

Word n-grams are hashed into buckets and counted over the full corpus and the full target. A
document's log importance weight is the sum of its n-grams' bucket log ratios. Taking the highest
weights after adding Gumbel noise samples without replacement. Logarithms are stored as fixed-point
integers (thousandths), so sums are exact and independent of summation order.

Texts are never shuffled. Only bucket totals and the head vocabulary are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from pulsegrid.llm.documents import broadcast_with_code, stored, text_bytes
from pulsegrid.llm.head_vocabulary import WORD_BYTES, fit_head_vocabulary
from pulsegrid.llm.packed import (
    split_by_bytes,
    lower_case_words,
    lengths_to_offsets,
    pack,
)
from pulsegrid.operators.ordering import add_rank

_LOG_SCALE = 1000
_BATCH_BYTES = 1 << 21


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    max_run: int = 3,
    n_buckets: int = 10_000,
    seed: int = 42,
    head_size: int = 1 << 16,
) -> DataFrame:
    """Score each document by its importance weight and rank the sampled documents.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` per row.

    Features are n-grams of 1 to ``max_run`` words, ignoring ASCII case and punctuation. ``weight``
    is the log ratio of their probabilities in the ``text`` of ``target`` and in the corpus, and
    ``score`` adds noise that depends only on the seed and the id. Among documents with at least
    ``min_words`` words, the top ``percent`` (rounded down) are sampled and ranked from 1; the rest
    have a null rank. ``head_size`` limits the broadcast vocabulary and does not affect the result.

    Texts are not truncated. Null and empty texts have no features and weight 0, and an empty target
    favours rare features. Ties are broken by ascending id; null ids sort last and share one noise
    value. Duplicate rows are counted and sampled individually. Other columns are ignored, and empty
    input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))
    head_vocab = broadcast_with_code(
        docs.sparkSession, fit_head_vocabulary(texts.select("data"), head_size)
    )
    hasher = FeatureHasher(head_vocab, max_run, n_buckets)
    log_ratios = compute_bucket_log_ratios(hasher.totals(target), hasher.totals(docs))
    schema = "doc_id long, n_words long, n_features long, weight long"
    weighted = texts.mapInArrow(partial(hasher.weigh, gains=log_ratios), schema)
    scored = stored(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed)), "weights"
    )

    is_eligible = col("n_words") >= min_words
    sample_size = percent * scored.where(is_eligible).count() // 100
    ranked = add_rank(
        scored, [~is_eligible, desc("score"), asc_nulls_last("doc_id")], "rank"
    )
    rank = col("rank")
    return ranked.withColumn("rank", when(is_eligible & (rank <= sample_size), rank))


def compute_bucket_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Compute each bucket's Laplace-smoothed log probability ratio in thousandths, rounded down."""
    target_total, corpus_total = (
        float(counts.sum() + len(counts)) for counts in (target, corpus)
    )
    ratios = (target + 1) * corpus_total / ((corpus + 1) * target_total)
    return np.array([math.floor(_LOG_SCALE * math.log(ratio)) for ratio in ratios])


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hash_value = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return floor(-_LOG_SCALE * ln(-ln((hash_value + 0.5) / 2.0**32)))


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``max_run`` words into buckets using CRC-32."""

    head: Broadcast
    max_run: int
    n_buckets: int

    def totals(self, table: DataFrame) -> np.ndarray:
        """Return the exact feature count per bucket over the ``text`` of all rows."""
        counts = table.select(text_bytes().alias("data")).mapInArrow(
            self._count, "at long, n long"
        )
        sums = counts.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros(self.n_buckets, np.int64)
        totals[sums["at"].to_numpy()] = sums["n"].to_numpy()
        return totals

    def weigh(self, batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator:
        """Yield each text's word count, feature count and sum of feature log ratios (``gains``)."""
        gains = np.append(gains, 0)
        for rows, word_offsets, buckets in self._hashed(batches):
            n_words = np.diff(word_offsets)
            n_features = sum(
                np.maximum(n_words - lookback, 0) for lookback in range(self.max_run)
            )
            prefix_sums = lengths_to_offsets(
                sum(gains[bucket_ids] for bucket_ids in buckets)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": n_words,
                    "n_features": n_features,
                    "weight": np.diff(prefix_sums[word_offsets]),
                }
            )

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.n_buckets + 1, np.int64)
        for _, _, buckets in self._hashed(batches):
            for bucket_ids in buckets:
                counts += np.bincount(bucket_ids, minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts[:-1])
        yield pa.record_batch({"at": nonempty_buckets, "n": counts[nonempty_buckets]})

    def _hashed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield batch slices with each text's word offset and the bucket ids per n-gram length.

        N-grams that would start before their text are assigned the sentinel bucket ``n_buckets``.
        """
        for batch in batches:
            for rows in split_by_bytes(batch, "data", _BATCH_BYTES):
                texts = pack(rows["data"])
                words, starts = lower_case_words(texts, WORD_BYTES)
                word_offsets = np.searchsorted(starts, texts.offsets)
                positions = np.arange(len(words)) - np.repeat(
                    word_offsets[:-1], np.diff(word_offsets)
                )
                buckets = [
                    np.where(
                        positions >= lookback, crcs % self.n_buckets, self.n_buckets
                    )
                    for lookback, crcs in enumerate(
                        self.head.value.run_crcs(words, self.max_run)
                    )
                ]
                yield rows, word_offsets, buckets
