"""Tests for line deduplication against a brute-force reference."""

import random

import pytest

from pulsegrid.llm.line_dedup import dedupe_lines
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_line_dedup(texts, max_edits):
    def is_near_duplicate(a, b):
        return edit_distance(a, b) <= max_edits

    seen, deduped_texts = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not (
                line.strip() and any(is_near_duplicate(line, other) for other in seen)
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        deduped_texts.append("\n".join(retained_lines))
    return deduped_texts


@pytest.mark.parametrize("max_edits", [1, 2])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["", " "] * 5
    for length in [*range(1, 16)] * 2:
        line = "".join(rng.choices("aabé🙂", k=length))
        for _ in range(8):
            lines.append(line)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(line))
                line = (
                    line[:pos]
                    + rng.choice(["", "a", "b"])
                    + line[pos + rng.randint(0, 1) :]
                )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    deduped = dedupe_lines(make_documents(spark, texts).repartition(3), max_edits)
    assert collect_by_doc_id(deduped, "text") == reference_line_dedup(texts, max_edits)


def test_deduplicates_very_long_and_high_frequency_lines(spark):
    long_line = generate_text(0, 10_000)
    char_run = "a" * 50_000
    texts = [f"Accept all cookies\n{generate_text(seed, 8)}" for seed in range(1, 200)]
    texts += [
        long_line,
        long_line[:-7] + long_line[-6:],
        f"x{long_line}x",
        char_run,
        char_run + "a",
    ]
    removed = collect_by_doc_id(
        dedupe_lines(make_documents(spark, texts)), "removed_lines"
    )
    assert removed == [[], *[[0]] * 198, [], [0], [], [], [0]]
