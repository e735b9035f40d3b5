"""Tests for suffix sorting against Python's built-in sort, and deduplication against brute force."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pulsegrid.llm import suffix_dedup
from pulsegrid.llm.queries import repeated_string_removals
from pulsegrid.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from pulsegrid.llm.suffix_dedup import remove_repeated_strings
from pulsegrid.sources.tables import read_table
from tests.compare import data_folder
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text


def reference_suffix_dedup(texts, min_bytes):
    """Yield (byte count, removed byte count, removed span count, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + min_bytes] for data in encoded for pos in range(len(data))
    )
    for data in encoded:
        keep_mask = [True] * len(data)
        for pos in range(len(data) - min_bytes + 1):
            if window_counts[data[pos : pos + min_bytes]] > 1:
                keep_mask[pos : pos + min_bytes] = [False] * min_bytes
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield len(data), keep_mask.count(False), n_spans, bytes(
            compress(data, keep_mask)
        )


def run_suffix_dedup(spark, texts, **options):
    deduplicated = remove_repeated_strings(
        make_documents(spark, texts).repartition(3), **options
    )
    return collect_by_doc_id(
        deduplicated, "struct(n_bytes, n_removed, size(spans), kept_bytes)"
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 40, b"\0" * 70, b"abc" * 25]),
        max_size=12,
    ),
    st.sampled_from([8, 30, 31, 32, 62, 63, 200]),
)
def test_buckets_form_suffix_array_with_long_common_prefixes(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    prefix_counts = Counter(text[pos : pos + depth] for pos in starts)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth)
    buckets = list(sorter.buckets(starts))
    actual = [text[pos : pos + depth] for bucket in buckets for pos in bucket]
    assert actual == sorted(prefix_counts.elements())
    is_duplicate = [
        flag for bucket in buckets for flag in sorter.has_equal_neighbour(bucket)
    ]
    assert is_duplicate == [prefix_counts[prefix] > 1 for prefix in actual]


@pytest.mark.parametrize(
    ("min_bytes", "block_bytes"), [(8, 1 << 21), (13, 300), (50, 2000)]
)
def test_random_texts_match_brute_force_for_any_block_size(
    spark, min_bytes, block_bytes
):
    rng = random.Random(min_bytes)
    parts = [
        "a",
        "b",
        "é",
        "🙂",
        "\0",
        "ab" * 9,
        *(generate_text(seed, 6) for seed in range(8)),
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(80)]
    actual = run_suffix_dedup(
        spark, texts, min_bytes=min_bytes, block_bytes=block_bytes
    )
    assert actual == list(reference_suffix_dedup(texts, min_bytes))


def test_handles_span_boundaries_overlaps_and_document_boundaries(spark):
    passage = generate_text(0, 100)[:200]
    other = generate_text(1, 100)[:300]
    texts = [
        f"<{passage}>",
        f"[{passage}]{passage}",
        f"({passage[:199]})",
        "z" * 200,
        "y" * 201,
        other[:150],
        other[150:],
        other,
        # These two characters share their last UTF-8 byte, so a span starts mid-character.
        f"é{generate_text(2, 100)}",
        f"©{generate_text(2, 100)}",
        None,
    ]
    actual = run_suffix_dedup(spark, texts)
    assert [row.n_removed for row in actual[:8]] == [200, 400, 0, 0, 201, 0, 0, 0]
    assert [row.kept_bytes for row in actual[8:]] == [b"\xc3", b"\xc2", b""]
    assert actual == list(reference_suffix_dedup(texts, 200))


def test_passage_shared_by_all_documents_does_not_skew_anchors(spark, monkeypatch):
    texts = [
        f"{generate_text(n, 40)} {generate_text(0, 50, 'de')} {generate_text(-n, 40)}"
        for n in range(1, 300)
    ]
    original_fn = suffix_dedup._pieces
    anchor_sizes = []

    def record_anchor_sizes(*args):
        segments = original_fn(*args)
        anchor_sizes.extend(
            n
            for _, n in segments.groupBy("anchor").agg(F.sum(length("data"))).collect()
        )
        return segments

    monkeypatch.setattr(suffix_dedup, "_pieces", record_anchor_sizes)
    assert run_suffix_dedup(spark, texts, block_bytes=16_000) == list(
        reference_suffix_dedup(texts, 200)
    )
    assert max(anchor_sizes) <= 2000


def test_query_matches_brute_force_on_sample_documents(spark):
    folder = data_folder("sf0.001")
    texts = collect_by_doc_id(read_table(spark, folder, "documents"), "text")
    actual = collect_by_doc_id(
        repeated_string_removals(spark, folder), "struct(* EXCEPT (doc_id))"
    )
    assert actual == [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in reference_suffix_dedup(texts, 200)
    ]
    assert any(0 < row.n_removed < row.n_bytes for row in actual)
