"""Tests for importance resampling: held-out accuracy, sample size and randomness."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from pulsegrid.llm.queries import target_labels
from pulsegrid.llm.resampling import importance_resample, log_ratios, ngram_buckets
from pulsegrid.sources.tables import read_table
from tests.compare import data_folder
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text

LABEL_SCHEMA = "doc_id long, is_target boolean"


def reference_hash_buckets(text):
    words = re.findall(rb"[0-9A-Za-z\x80-\xff]+", text.encode())
    punctuation = re.findall(rb"[^0-9A-Za-z\x80-\xff\s]+", text.encode())
    ngrams = [zlib.crc32(token) for token in words + punctuation]
    ngrams += [
        zlib.crc32(first) << 32 | zlib.crc32(second)
        for first, second in pairwise(words)
    ]
    ngrams += [
        int.from_bytes(w[:n], "little")
        for w in words
        for n in range(4, min(len(w), 7) + 1)
    ]
    return [ngram * 0x9E3779B97F4A7C15 % 2**64 >> 43 for ngram in ngrams]


def reference_gumbel_noise(doc_id, text):
    state = 42
    text_hash = xxhash.xxh64_intdigest(text.encode(), 42)
    for part in (
        bytes(4),
        doc_id.to_bytes(8, "little"),
        text_hash.to_bytes(8, "little"),
    ):
        state = xxhash.xxh64_intdigest(part, state)
    return -math.log(-math.log(((state >> 12) + 0.5) / 2**52))


def test_weights_and_sample_match_python_reference(spark):
    # Inject a synthetic advertisement into every third text, repeated 0 to 3 times.
    advert = "BUY cheap pills!!! "
    texts = [
        f"{generate_text(n, 40)}. {advert * (n % 3 == 0) * (n % 4)}" for n in range(200)
    ]
    target_ids = [n for n in range(100) if n % 3]
    raw_counts = Counter(
        bucket for text in texts for bucket in reference_hash_buckets(text)
    )
    target_counts = Counter(
        bucket for n in target_ids for bucket in reference_hash_buckets(texts[n])
    )
    scale = target_counts.total() / raw_counts.total()
    ratios = {}
    for bucket, count in raw_counts.items():
        observed = target_counts[bucket]
        expected = count * scale
        ratio = (observed + 0.5) / (expected + 0.5)
        is_significant = abs(observed - expected) > 2.5 * math.sqrt(
            max(observed, expected)
        )
        ratios[bucket] = ratio if is_significant and not 1 / 3 <= ratio <= 3 else 1
    norm = (
        sum(raw_counts[bucket] * ratio for bucket, ratio in ratios.items())
        / raw_counts.total()
    )
    log_terms = (
        [math.log(ratios[bucket] / norm) for bucket in reference_hash_buckets(text)]
        for text in texts
    )
    weights = [512 * sum(terms) / len(terms) for terms in log_terms]
    top_k_ids = sorted(
        range(200), key=lambda n: -weights[n] - reference_gumbel_noise(n, texts[n])
    )[:120]

    labels = spark.createDataFrame(
        [(n, n in target_ids) for n in range(100)], LABEL_SCHEMA
    )
    actual = collect_by_doc_id(
        importance_resample(make_documents(spark, texts), labels, k=120),
        "(log_weight, kept)",
    )
    assert [row.log_weight for row in actual] == pytest.approx(weights) and min(
        weights
    ) < -50
    assert [row.kept for row in actual] == [n in top_k_ids for n in range(200)]


def test_keeps_clean_and_drops_low_quality_and_toxic_held_out_documents(spark):
    folder = data_folder("sf0.1")
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    sampled = importance_resample(docs, target_labels(labels.where("doc_id % 4 != 0")))
    retention_rates = sampled.join(labels.where("doc_id % 4 = 0"), "doc_id").selectExpr(
        "avg(if(quality = 1 AND toxic = 0, int(kept), NULL))",
        "avg(if(quality = 0, int(kept), NULL))",
        "avg(if(toxic = 1, int(kept), NULL))",
    )
    clean_rate, low_quality_rate, toxic_rate = retention_rates.first()
    assert clean_rate > 0.99 and low_quality_rate < 0.05 and toxic_rate < 0.05


@pytest.mark.parametrize(
    ("one", "other", "n_shared"),
    [
        ("wal", "walk", 0),
        ("walks", "walked", 1),
        ("wanderer", "wandering", 3),
        ("", "walk", 0),
    ],
)
def test_words_share_one_bucket_per_common_prefix(one, other, n_shared):
    buckets = (set(ngram_buckets(word.encode(), 30)) for word in (one, other))
    assert len(set.intersection(*buckets)) == n_shared


def test_unseen_forms_of_toxic_stem_are_rejected(spark):
    def generate_toxic_text(seed):
        # Append variants of a made-up insult, each of which occurs only once.
        return " ".join(
            [generate_text(seed), *(f"grumbol{seed}x{form}" for form in range(3))]
        )

    docs = make_documents(
        spark,
        [
            generate_text(seed) if seed % 5 else generate_toxic_text(seed)
            for seed in range(300)
        ],
    )
    labels = spark.createDataFrame(
        [(seed, seed % 5 != 0) for seed in range(150)], LABEL_SCHEMA
    )
    kept = collect_by_doc_id(importance_resample(docs, labels, k=240), "kept")
    assert kept == [seed % 5 != 0 for seed in range(300)]


def test_log_ratios_are_normalized_and_reweight_toward_target():
    raw_counts = np.array([9000, 9000, 2000, 3, 0])
    target_counts = np.array([2510, 2490, 0, 0, 0])
    ratios = log_ratios(raw_counts, target_counts)
    assert raw_counts / raw_counts.sum() @ np.exp(ratios) == pytest.approx(1)
    assert ratios[2] < -6 and len(set(ratios[[0, 1, 3, 4]])) == 1


def test_gumbel_top_k_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [generate_text(seed, 5) for seed in range(2000)])
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    sampled = importance_resample(docs, empty_labels, k=300, bucket_bits=10)
    keys = np.array(collect_by_doc_id(sampled, "sample_key"))
    kept = np.array(collect_by_doc_id(sampled, "kept"))
    assert kept.sum() == 300 and keys[kept].min() > keys[~kept].max()
    assert (keys.mean(), keys.var()) == pytest.approx(
        (np.euler_gamma, np.pi**2 / 6), rel=0.12
    )
    repartitioned_sample = importance_resample(
        docs.repartition(5), empty_labels, k=300, bucket_bits=10
    )
    assert collect_by_doc_id(repartitioned_sample, "kept") == kept.tolist()
