"""Test target resampling against a reference implementation that hashes every feature's bytes."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm import head_vocabulary
from pulsegrid.llm.documents import text_bytes
from pulsegrid.llm.head_vocabulary import HeadVocabulary, fit_head_vocabulary
from pulsegrid.llm.queries import benchmark_like_sample
from pulsegrid.llm.target_resampling import resample_to_target
from pulsegrid.sources.tables import read_table
from tests.compare import data_folder
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text

RESULT_EXPR = "struct(n_features, weight, score, rank)"
WORDS = [b"a", b"of", b"the", "übermäßig".encode(), b"x" * 32]


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets_of(text):
    words = reference_tokenize(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_resampling(texts_by_id, targets, percent=5):
    features = {
        doc_id: buckets_of(text) for doc_id, text in sorted(texts_by_id.items())
    }
    source_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(bucket for text in targets for bucket in buckets_of(text))
    n_source = source_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    weights = {
        doc_id: sum(map(log_ratios.get, buckets))
        for doc_id, buckets in features.items()
    }

    def compute_score(doc_id):
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        return weights[doc_id] + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )

    eligible_ids = [
        doc_id
        for doc_id in features
        if len(reference_tokenize(texts_by_id[doc_id])) >= 20
    ]
    ranked_ids = sorted(
        eligible_ids, key=lambda doc_id: (-compute_score(doc_id), doc_id)
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(ranked_ids[: percent * len(ranked_ids) // 100], 1)
    }
    return [
        (
            len(features[doc_id]),
            weights[doc_id],
            compute_score(doc_id),
            ranks.get(doc_id),
        )
        for doc_id in features
    ]


def to_binary_array(values):
    return pa.array(values, pa.binary())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(WORDS)), st.integers(0, len(WORDS)), st.integers(0, 9))
def test_ngram_checksums_match_crc32_of_joined_words(words, n_head, n_pairs):
    pairs = [(first, second) for first in WORDS[:n_head] for second in WORDS[:n_head]][
        :n_pairs
    ]
    first_words, second_words = ([pair[side] for pair in pairs] for side in (0, 1))
    vocab = HeadVocabulary(
        to_binary_array(WORDS[:n_head]),
        to_binary_array(first_words),
        to_binary_array(second_words),
    )
    for n, crcs in enumerate(vocab.run_crcs(to_binary_array(words), 4), 1):
        ngrams = (words[i : i + n] for i in range(len(words) - n + 1))
        assert crcs[n - 1 :].tolist() == [
            zlib.crc32(b" ".join(ngram)) for ngram in ngrams
        ]


def test_only_out_of_vocabulary_words_are_hashed_from_bytes(spark, monkeypatch):
    docs = make_documents(spark, [f"Of the {n} of the, of the" for n in range(50)])
    vocab = fit_head_vocabulary(docs.select(text_bytes().alias("data")), size=4)
    original_crc32, hashed_inputs = zlib.crc32, set()

    def spy_crc32(data, state=0):
        hashed_inputs.add(data)
        return original_crc32(data, state)

    monkeypatch.setattr(head_vocabulary.zlib, "crc32", spy_crc32)
    list(vocab.run_crcs(to_binary_array([b"of", b"the", b"7", b"of"]), 3))
    assert hashed_inputs == {b"7"}


@pytest.mark.parametrize("head_size", [0, 30, 1 << 16])
def test_resampling_matches_reference_and_selects_target_language(spark, head_size):
    texts = [
        generate_text(n, 15 + n % 30, "de" if n % 4 == 0 else "en") for n in range(120)
    ]
    texts += [None, "", "?!", "One", "Two WORDS", f"Ünï_code-ÄÖ 42\0{'long' * 30} 🙂"]
    targets = [None, *(generate_text(-n, 60, "de") for n in range(40))]
    docs = make_documents(spark, texts).repartition(3)
    target_docs = make_documents(spark, targets)
    actual = collect_by_doc_id(
        resample_to_target(docs, target_docs, percent=10, head_size=head_size),
        RESULT_EXPR,
    )
    assert actual == reference_resampling(dict(enumerate(texts)), targets, percent=10)
    assert {doc_id % 4 for doc_id, row in enumerate(actual) if row.rank} == {0}


def test_tied_rows_get_distinct_ranks_with_empty_target(spark):
    docs = spark.createDataFrame(
        [(7, generate_text(0, 20))] * 5, "doc_id long, text string"
    )
    rows = resample_to_target(docs, docs.limit(0), percent=59).collect()
    assert Counter(row.rank for row in rows) == {1: 1, 2: 1, None: 3}


def test_query_matches_reference_on_sample_documents(spark):
    folder = data_folder("sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    targets = [row.text for row in read_table(spark, folder, "benchmark").collect()]
    assert collect_by_doc_id(
        benchmark_like_sample(spark, folder), RESULT_EXPR
    ) == reference_resampling(texts, targets)
