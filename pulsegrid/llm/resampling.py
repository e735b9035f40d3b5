"""Document selection by importance resampling (Xie et al., NeurIPS 2023).

Fits two generative models over hashed n-grams: one on the raw corpus and one on its target
documents. A document's importance weight is its likelihood ratio under the two models. The Gumbel
top-k trick then samples by these weights without replacement.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, desc, floor, log

from pulsegrid.llm.counters import sum_counters
from pulsegrid.llm.documents import (
    rowwise_arrow_udf,
    sample_labels,
    spread,
    stored,
    text_bytes,
    uniform_draw,
    with_results,
    to_working_rows,
)
from pulsegrid.operators.ordering import add_rank

# Normalise weights to a passage with this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 512
# Cost of dropping a target relative to keeping a non-target, used to calibrate the sample size.
FALSE_NEGATIVE_COST = 5
# Byte lengths of the word prefixes used as additional n-gram features. The maximum is 8.
PREFIX_LENGTHS = (4, 5, 6, 7)

_PRIOR_COUNT = 0.5
_MIN_DEVIATIONS = 2.5
_MIN_RATIO = 3.0
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([[256**length - 1] for length in PREFIX_LENGTHS], np.uint64)

_IS_WORD_BYTE = [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
_WORDS_ONLY = bytes(
    byte if in_word else ord(" ") for byte, in_word in enumerate(_IS_WORD_BYTE)
)
_PUNCTUATION_ONLY = bytes(
    ord(" ") if in_word else byte for byte, in_word in enumerate(_IS_WORD_BYTE)
)


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    bucket_bits: int = 21,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, the Gumbel-perturbed ``sample_key`` and a ``kept`` flag to each row.

    ``labels`` has columns ``doc_id`` and ``is_target``; at most ``max_labels`` labels are used. The
    raw model is fitted on all documents. The ``k`` rows with the largest keys are kept. By default,
    ``k`` is the number of rows above the weight threshold that best separates labelled targets from
    labelled non-targets. If either class is missing, it defaults to all rows.

    Null labels are ignored, and a document with multiple labels is a target only if all are true.
    Null and empty texts have log weight 0. Duplicate rows get the same key, and all rows tied with
    the k-th are kept. See `pulsegrid.llm.documents` for how ids, other columns and empty tables
    are handled.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(bool_and("is_target").alias("is_target")).dropna()
    )
    rows = to_working_rows(docs).join(
        sample_labels(doc_labels, max_labels), "doc_id", "left"
    )
    count_ngrams = partial(_count_ngrams, bucket_bits=bucket_bits)
    counts = sum_counters(
        rows.select(text_bytes(), "is_target"), count_ngrams, 2 << bucket_bits
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(*counts.reshape(2, -1))
    )

    def compute_log_weight(text: bytes) -> tuple[float]:
        buckets = ngram_buckets(text, bucket_bits)
        return (
            PASSAGE_NGRAMS
            * broadcast_ratios.value[buckets].sum()
            / max(len(buckets), 1),
        )

    weighted = rows.select(
        "*",
        spread(
            rowwise_arrow_udf(compute_log_weight, "log_weight double")(text_bytes())
        ),
    )
    gumbel_noise = -log(-log(uniform_draw(seed)))
    weighted = weighted.withColumn("sample_key", col("log_weight") + gumbel_noise)

    # Materialise only the keys. Recomputing weights is cheaper than shuffling the texts for a join.
    keys = stored(
        weighted.select("log_weight", "sample_key", "is_target"), "sample-keys"
    )
    threshold = _top_k_threshold(keys, _calibrated_size(keys) if k is None else k)
    sampled = weighted.withColumn("kept", col("sample_key") >= threshold)
    return with_results(docs, sampled, "log_weight", "sample_key", "kept")


def ngram_buckets(text: bytes, bucket_bits: int) -> np.ndarray:
    """Hash a text's words, punctuation runs, word bigrams and word prefixes into buckets.

    Prefix features let a rare word share statistics with other words that have the same stem.
    Hashing is case-sensitive.
    """
    words = text.translate(_WORDS_ONLY).split()
    punctuation = text.translate(_PUNCTUATION_ONLY).split()
    unigrams = np.fromiter(
        map(zlib.crc32, words + punctuation), np.uint64, len(words) + len(punctuation)
    )
    word_hashes = unigrams[: len(words)]
    ngrams = np.concatenate(
        [unigrams, word_hashes[:-1] << 32 | word_hashes[1:], _word_prefixes(words)]
    )
    return (ngrams * _HASH_MULTIPLIER >> (64 - bucket_bits)).view(np.int64)


def log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target-model to raw-model probability for each bucket.

    The target model is the raw model adjusted only in buckets where the difference in counts is
    both large and statistically significant (a sparse additive model; Eisenstein et al., 2011).
    Otherwise, noise from the many uninformative n-grams would dominate the few informative ones.
    """
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    raw_probs = raw_counts / raw_counts.sum()
    expected = raw_probs * target_counts.sum()
    log_ratio = np.log((target_counts + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))
    is_significant = abs(target_counts - expected) > _MIN_DEVIATIONS * np.sqrt(
        np.maximum(target_counts, expected)
    )
    log_ratio *= is_significant & (abs(log_ratio) > np.log(_MIN_RATIO))
    return log_ratio - np.log(raw_probs @ np.exp(log_ratio))


def _word_prefixes(words: list[bytes]) -> np.ndarray:
    """Pack word prefixes into integers, skipping any `PREFIX_LENGTHS` longer than the word."""
    prefixes = np.array(words, "S8").view("<u8") & _PREFIX_MASKS
    return prefixes[prefixes > _PREFIX_MASKS >> 8]


def _count_ngrams(
    batch: pa.RecordBatch, counters: np.ndarray, bucket_bits: int
) -> None:
    raw_counts, target_counts = counters.reshape(2, -1)
    for text, is_target in zip(*batch.columns):
        buckets = ngram_buckets(text.as_py(), bucket_bits)
        np.add.at(raw_counts, buckets, 1)
        if is_target.as_py():
            np.add.at(target_counts, buckets, 1)


def _calibrated_size(keys: DataFrame) -> int:
    """Count the rows above the lowest threshold that minimises cost on the labelled documents.

    Log weights are bounded, so the integer-binned histogram collected to the driver is bounded too.
    """
    counts = count("*"), count_if("is_target"), count_if(~col("is_target"))
    histogram = keys.groupBy(floor("log_weight")).agg(*counts)
    bins_desc = np.array([(0, 0, 0, 0), *sorted(histogram.collect(), reverse=True)])
    _, n_rows, n_targets, n_non_targets = bins_desc.cumsum(axis=0).T
    gain = FALSE_NEGATIVE_COST * n_targets - n_non_targets
    return int(n_rows[gain == gain.max()][-1] if n_targets[-1] else n_rows[-1])


def _top_k_threshold(keys: DataFrame, k: int) -> float:
    ranked = add_rank(keys.select("sample_key"), [desc("sample_key")], "rank")
    threshold = ranked.where(col("rank") <= k).agg(F.min("sample_key")).first()[0]
    return float("inf") if threshold is None else threshold
