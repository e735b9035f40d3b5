"""Tests for content-defined chunking and substring deduplication."""

import random
from os.path import commonprefix
from string import ascii_lowercase

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm import substring_dedup
from pulsegrid.llm.substring_dedup import (
    GEAR_TABLE,
    GEAR_CHARS,
    GEAR_SHIFT,
    chunk_boundaries,
)
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text


@settings(deadline=None)
@given(st.text(max_size=60))
def test_gear_hashes_match_rolling_reference(text):
    expected = [0]
    for character in text:
        expected.append(
            ((expected[-1] << GEAR_SHIFT) + int(GEAR_TABLE[ord(character) % 256]))
            % 2**32
        )
    assert substring_dedup.gear_hashes(text).tolist() == expected[1:]


@settings(deadline=None)
@given(st.integers(0, 1000), st.text(min_size=1, max_size=30))
def test_insertion_changes_only_nearby_chunk_boundaries(at, inserted):
    text = generate_text(0, 300)
    before = chunk_boundaries(text, 64)
    after = chunk_boundaries(text[:at] + inserted + text[at:], 64)
    realigned = np.where(after > at, np.maximum(after - len(inserted), at), after)
    assert all(
        abs(boundary - at) <= 64 + GEAR_CHARS
        for boundary in set(before) ^ set(realigned)
    )
    assert 24 < np.diff(before).mean() < 40


def common_prefix_length(text, other):
    return sum(len(word) + 1 for word in commonprefix([text.split(), other.split()]))


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    passages = [generate_text(1000 + i, 70, "de")[:284] for i in range(40)]
    notice = "All rights reserved by the made-up authors of this corpus."
    parts = [
        (
            f"{notice}\n{generate_text(n, 30 + n)} ",
            passages[n % 40],
            f" {generate_text(500 + n)}",
        )
        for n in range(120)
    ]
    docs = make_documents(spark, map("".join, parts))
    rows = sorted(substring_dedup.dedupe_substrings(docs).collect())
    for row, (prefix, passage, suffix) in zip(rows, parts, strict=True):
        original = prefix + passage + suffix
        assert row.n_repeated_chars >= 140
        if row.doc_id < 40:
            assert (row.text, row.spans) == (original, [])
            continue
        ((start, end),) = row.spans
        # Adjacent words that happen to match an earlier occurrence extend the duplicate span.
        earlier = parts[row.doc_id % 40 : row.doc_id : 40]
        left_overlap = max(
            common_prefix_length(prefix[::-1], other[::-1]) for other, _, _ in earlier
        )
        right_overlap = max(
            common_prefix_length(suffix, other) for _, _, other in earlier
        )
        assert (start, end) == (
            len(prefix) - left_overlap,
            len(prefix + passage) + 1 + right_overlap,
        )
        assert row.text == original[:start] + original[end:]
        assert original[start - 1] == original[end - 1] == " "


def test_empties_exact_duplicates_and_removes_repeats_within_a_document(spark):
    texts = [
        generate_text(0),
        generate_text(0),
        f"{generate_text(1)} {generate_text(1)}",
        "a " * 50_000,
    ]
    rows = sorted(
        substring_dedup.dedupe_substrings(make_documents(spark, texts)).collect()
    )
    assert [row.text for row in rows[:2]] == [texts[0], ""]
    assert 0 < rows[3].n_chars < 300
    assert (
        rows[2].text.startswith(generate_text(1))
        and rows[2].n_chars < len(generate_text(1)) + 100
    )


def test_long_word_adjacent_to_duplicate_passage_is_not_split(spark):
    url = "https://www.example.com/a/rather/long/path/to"
    texts = [
        f"{marker}/{url} {generate_text(0)} {url}/{marker}"
        for marker in ("first", "second")
    ]
    texts.append("a" * 100_000)
    actual = collect_by_doc_id(
        substring_dedup.dedupe_substrings(make_documents(spark, texts)), "text"
    )
    assert actual == [texts[0], f"second/{url} {url}/second", texts[2]]


def test_chunk_digests_remove_passage_and_windows_only_refine_boundaries(
    spark, monkeypatch
):
    passage = generate_text(0, 5000)
    original_fn = substring_dedup._first_windows_by_document
    window_counts = []

    def suppress_window_matches(windows):
        window_counts.append(windows.selectExpr("sum(size(digests))").first()[0])
        unique_digests_expr = (
            "transform(digests, (digest, n) -> xxhash64(doc_rank, n)) AS digests"
        )
        return original_fn(
            windows.selectExpr("doc_rank", "text_hash", unique_digests_expr)
        )

    monkeypatch.setattr(
        substring_dedup, "_first_windows_by_document", suppress_window_matches
    )
    original = f"{generate_text(1)} {passage} {generate_text(2)}"
    texts = [original, f"A {passage} B", original]
    _, partial_dup, exact_dup = collect_by_doc_id(
        substring_dedup.dedupe_substrings(make_documents(spark, texts)), "text"
    )
    assert exact_dup == "" and len(partial_dup) < 150 and window_counts[0] < 500


def generate_words(seed, n_words, length):
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(n_words)]


def test_removes_exact_span_of_51_short_words_but_keeps_50(spark):
    texts, expected = [], []
    for seed in range(40):
        words = generate_words(seed, 50 + seed % 2, 1 + seed // 10)
        original = f"A1 {' '.join(words)} A2"
        duplicate = "B1 " + " \n".join(words) + " B2"
        # Each chunk first occurs in a fragment that is below the minimum match length.
        fragments = [" ".join(words[:45]), " ".join(words[-45:])]
        texts += [*fragments, original, duplicate]
        expected += [*fragments, original, "B1 B2" if len(words) == 51 else duplicate]
    assert (
        collect_by_doc_id(
            substring_dedup.dedupe_substrings(make_documents(spark, texts)), "text"
        )
        == expected
    )


def test_removes_exact_span_of_passage_without_spaces(spark):
    # Synthetic passage of random CJK characters.
    passage = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9000), k=284)))
    texts = [f"あ{passage}い", f"う{passage}え", f"お{passage[1:]}か"]
    actual = collect_by_doc_id(
        substring_dedup.dedupe_substrings(make_documents(spark, texts)), "text"
    )
    assert actual == [texts[0], "うえ", texts[2]]


def test_remaining_words_match_brute_force(spark):
    rng = random.Random(0)
    sources = [generate_text(seed, 150, "de").split() for seed in range(8)]
    sources += [generate_words(length, 150, length) for length in range(1, 6)]
    sources += [
        generate_words(period, period, 4) * (150 // period)
        for period in (1, 2, 3, 7, 11)
    ]
    texts, expected, seen = [], [], set()
    for _ in range(100):
        fragments = (
            source[rng.randrange(90) :] for source in rng.choices(sources, k=3)
        )
        words = [
            word for fragment in fragments for word in fragment[: rng.randrange(20, 80)]
        ]
        duplicate_positions = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 51, len(words)) + 1):
                passage = " ".join(words[start:end]) + " "
                if end - start == 51 or len(passage) >= 284:
                    duplicate_positions.update(
                        range(start, end) if passage in seen else ()
                    )
                    seen.add(passage)
        texts.append(" ".join(words))
        expected.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    actual = collect_by_doc_id(
        substring_dedup.dedupe_substrings(make_documents(spark, texts)), "text"
    )
    assert [text.split() for text in actual] == expected
