"""Tests for benchmark matching against brute force and for removal of contaminated text."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm import decontamination
from pulsegrid.llm.automaton import ITEM_SEPARATOR, SuffixAutomaton
from pulsegrid.llm.decontamination import decontaminate
from pulsegrid.llm.queries import benchmark_overlap
from pulsegrid.sources.tables import write_tables
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text

ITEM_SCHEMA = "item_id long, text string"
WORDS_STRATEGY = st.lists(st.integers(0, 2), max_size=12)


def reference_contamination(items, words, window_size):
    spans, matched_ids = set(), set()
    for item_id, item in items:
        size = min(window_size, len(item))
        windows = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in range(len(words) if item else 0):
            if words[start : start + size] in windows:
                spans.add((start, start + size))
                matched_ids.add(item_id)
    return spans, matched_ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(WORDS_STRATEGY, max_size=5),
    WORDS_STRATEGY,
    st.sampled_from([1, 30]),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force(items, words, repeats, window_size):
    concatenated = np.array(
        [word for item in items for word in (ITEM_SEPARATOR, *item)], int
    )
    automaton, words = SuffixAutomaton(concatenated, window_size), words * repeats
    starts, ends, states = automaton.find_windows(np.array(words, int))
    actual = set(zip(starts, ends)), set(automaton.items_with(states))
    assert actual == reference_contamination(enumerate(items), words, window_size)

    ngrams = {
        tuple(item[pos : pos + n])
        for item in items
        for pos in range(12)
        for n in range(6)
    } | {()}
    expected_lengths = [
        max(
            n
            for n in range(min(window_size, end) + 1)
            if tuple(words[end - n : end]) in ngrams
        )
        for end in range(1, len(words) + 1)
    ]
    assert (
        automaton.longest_matches(np.array(words, int))[0].tolist() == expected_lengths
    )


def test_20mb_benchmark_uses_single_scan_without_materializing(spark, monkeypatch):
    word_ids = np.random.default_rng(0).zipf(1.2, (30_000, 80)) % 100_000
    items = [[f"word{word_id:04}" for word_id in item] for item in word_ids.tolist()]
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": list(map(" ".join, items))}
    )
    assert benchmark["text"].nbytes > 20_000_000
    texts = [
        [*items[n][: n % 20], "apart", *items[-n][60:], *items[n + 1][::2]]
        for n in range(40)
    ]
    window_positions = {}
    for doc_id, words in enumerate(texts):
        for pos in range(len(words)):
            window_positions.setdefault(tuple(words[pos : pos + 10]), []).append(
                (doc_id, pos)
            )
    expected = [(set(), set()) for _ in texts]
    for item_id, item in enumerate(items):
        for window in window_positions.keys() & zip(
            *(item[shift:] for shift in range(10))
        ):
            for doc_id, pos in window_positions[window]:
                expected[doc_id][0].update(range(pos, pos + 10))
                expected[doc_id][1].add(str(item_id))

    monkeypatch.delattr(decontamination, "stored")
    actual = decontaminate(
        make_documents(spark, map(" ".join, texts)), spark.createDataFrame(benchmark)
    )
    assert collect_by_doc_id(actual, "struct(n_hit, item_ids)") == [
        (len(hit_positions), sorted(item_ids)) for hit_positions, item_ids in expected
    ]


@pytest.mark.parametrize("shard_bytes", [10_000, 200])
def test_matches_brute_force_regardless_of_shard_count(spark, shard_bytes):
    rng = random.Random(1)
    items = [(n, rng.choices("ab", k=rng.randint(6, 14))) for n in range(25)]
    texts = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(50)]
    benchmark = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in items], ITEM_SCHEMA
    )
    docs = make_documents(spark, (", ".join(words).upper() for words in texts))
    actual = decontaminate(docs, benchmark, shard_bytes=shard_bytes)
    assert collect_by_doc_id(actual, "struct(n_hit, item_ids)") == [
        (
            len({pos for span in spans for pos in range(*span)}),
            sorted(map(str, item_ids)),
        )
        for spans, item_ids in (
            reference_contamination(items, words, 10) for words in texts
        )
    ]


def test_removes_matched_passages_and_rejects_fully_contaminated_documents(
    spark, tmp_path
):
    item = generate_text(0, 30)
    clean_text = generate_text(1, 40, "de")
    nine_word_prefix = " ".join(item.split()[:9])
    texts = [
        f"{clean_text} <{item.upper()}> or Zoë? 42!",
        f"{clean_text} {nine_word_prefix}",
        f"Q: {item}",
        "ZOË 42",
    ]
    benchmark = spark.createDataFrame(
        [(10, item), (9, "zoë 42"), (None, "Q")], ITEM_SCHEMA
    )
    write_tables(
        {"documents": make_documents(spark, texts), "benchmark": benchmark},
        str(tmp_path),
    )
    rows = sorted(benchmark_overlap(spark, str(tmp_path)).collect())
    assert [(row.n_hit, row.n_items, row.kept, row.text) for row in rows] == [
        (32, 2, True, f"{clean_text} <> or !"),
        (0, 0, True, texts[1]),
        (31, 1, False, ""),
        (0, 0, True, texts[3]),
    ]
    assert rows[0].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
