"""Tests for phrase counts and collocations against a brute-force n-gram counter."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm.collocations import mine_collocations, score_phrases
from pulsegrid.llm.phrase_counts import Suffixes, count_phrases, frequent_prefixes
from pulsegrid.llm.queries import top_collocations
from pulsegrid.sources.tables import read_table
from tests.compare import data_folder
from tests.llm.corpus import generate_text

TEXT_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, min_count, max_words=5):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(
                word.decode() for word in re.findall(rb"[^\x20\x09]+", segment)
            )
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, words[pos : pos + n]) for pos in range(len(words) - n + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, min_count, top=2000):
    counts = reference_ngram_counts(rows, min_count)
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in counts.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words) and count >= counts[lang, words[start:end]]
    }
    scored_by_lang = {}
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            total = counts[lang, ()]
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
            )
            score = 1000 * count * total // (left * right)
            scored_by_lang.setdefault(lang, []).append(
                (" ".join(words), count, left, right, total, score)
            )
    return [
        (lang, rank, *row)
        for lang in sorted(scored_by_lang)
        for rank, row in enumerate(
            sorted(
                scored_by_lang[lang],
                key=lambda row: (-row[-1], -row[1], row[0].encode()),
            )[:top],
            1,
        )
    ]


def generate_random_rows(seed):
    rng = random.Random(seed)
    fragments = "a b of THE the É é \0 ， 🙂 . , \t \n \x0b".split(" ")
    fragments += ["of the", "x y z", "a a a a a a"]
    return [
        (rng.choice(["en", "de", "", None]), " ".join(rng.choices(fragments, k=n % 90)))
        for n in range(200)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 3)
        )
    ),
    st.integers(1, 6),
)
def test_frequent_prefix_counts_match_brute_force(weighted_suffixes, min_count):
    words = np.array(
        [word for suffix, _ in weighted_suffixes for word in suffix], np.int32
    )
    lengths = np.array([len(suffix) for suffix, _ in weighted_suffixes], np.int64)
    weights = np.array([weight for _, weight in weighted_suffixes])
    suffixes = Suffixes(None, words, np.cumsum(lengths) - lengths, lengths, weights)
    actual = [
        (tuple(words[start : start + length]), count)
        for prefixes in frequent_prefixes(suffixes, min_count)
        for start, length, count in prefixes.T
    ]
    expected = Counter()
    for suffix, weight in weighted_suffixes:
        expected.update({tuple(suffix[: n + 1]): weight for n in range(len(suffix))})
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


@pytest.mark.parametrize(
    "limits", [{}, {"route_size": 60}, {"route_size": 1}, {"max_filter_bits": 1}]
)
def test_counts_are_exact_with_skewed_routes_and_saturated_filter(spark, limits):
    rows = [
        *generate_random_rows(0),
        *(("en", f"of the {generate_text(n, 3)}") for n in [*range(200)] * 4),
    ]
    counts = count_phrases(
        spark.createDataFrame(rows, TEXT_SCHEMA).repartition(3), 4, **limits
    )
    assert sorted(counts.collect()) == sorted(
        (lang, " ".join(words), count)
        for (lang, words), count in reference_ngram_counts(rows, 4).items()
    )


@pytest.mark.parametrize(("min_count", "top"), [(3, 2000), (8, 5)])
def test_matches_brute_force_with_edge_cases_and_column_name_collisions(
    spark, min_count, top
):
    rows = generate_random_rows(min_count) + [
        ("fr", None),
        ("fr", ""),
        ("fr", generate_text(0, 60_000)),
    ]
    rows += [(None, "Tied pair. Other pair")] * 9 + [("und", "other pair")]
    colliding_columns = (
        f"'theirs' AS {name}" for name in ("data", "phrase", "count", "rank", "`a.b`")
    )
    docs = spark.createDataFrame(rows, TEXT_SCHEMA).selectExpr(
        "*", "NULL AS doc_id", *colliding_columns
    )
    actual = mine_collocations(docs, min_count, top=top)
    assert sorted(actual.collect()) == reference_collocations(rows, min_count, top)


def test_empty_input_returns_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], TEXT_SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**17 - 1
    left = 3 * 10**17
    right = 3 * 10**16
    joint = 10**16
    counts = [
        ("en", "", total),
        ("en", "a", left),
        ("en", "b", right),
        ("en", "a b", joint),
    ]
    scored = score_phrases(
        spark.createDataFrame(counts, "lang string, phrase string, count long")
    )
    assert scored.first().score == 1000 * joint * total // (left * right) == 999


def test_top_collocations_matches_brute_force_on_sample_documents(spark):
    folder = data_folder("sf0.01")
    rows = read_table(spark, folder, "documents").select("lang", "text").collect()
    actual = top_collocations(spark, folder)
    assert actual.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(actual.collect()) == reference_collocations(rows, 100) != []
