"""Tests for the quality ledger, filtering policies and rule ablations."""

import random
import re
import unicodedata

import pytest

from pulsegrid.llm import quality_rules
from pulsegrid.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    rule_mask,
)
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text

# Synthetic, deliberately corrupted texts, mapped to the rules that each one fails.
CASES = {
    generate_text(0): "",
    generate_text(1, 10): "",
    generate_text(1, 9): "too_few_words",
    generate_text(2, 40) + " a b c d e" * 2: "",
    generate_text(2, 39) + " a b c d e" * 2: "repeated_windows",
    generate_text(3).replace(" ", "# "): "many_symbols",
    generate_text(4).upper(): "shouting",
    generate_text(5).upper().replace(" ", " | "): "many_symbols,shouting",
    " ".join(map(str, range(100, 150))): "few_letters",
    " ".join(
        generate_text(n, 5).replace(" ", "") for n in range(20)
    ): "odd_word_length",
    "x" * 900 + generate_text(6, 30) + "\nok" * 4: "odd_word_length,repeated_lines",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules") / "ledger")
    quality_rules.build_ledger(make_documents(spark, CASES), path)
    return spark.read.parquet(path)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a a a a a a",
        "a a a a a",
        "é🙂\xa0x #<\x0by\n\n \n \né🙂\xa0x #<\x0by\nY",
    ]
    metrics = quality_rules.build_ledger(make_documents(spark, texts))
    columns = "struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"
    assert collect_by_doc_id(metrics, columns) == [
        (6, 6, 0, 0, 6),
        (5, 5, 0, 0, 0),
        (7, 15, 4, 1, 0),
    ]


def test_policies_are_evaluated_from_stored_failure_bits(ledger):
    current = quality_rules.apply_policy(ledger)
    assert collect_by_doc_id(current, "failed_rules") == list(CASES.values())
    assert collect_by_doc_id(current.where("kept"), "doc_id") == [0, 1, 3, 9]
    base = quality_rules.apply_policy(ledger, BASE_POLICY)
    assert collect_by_doc_id(base.where("NOT kept"), "doc_id") == [2, 4]


def test_ablation_matches_policy_with_rule_disabled(ledger):
    def count_kept(policy):
        return quality_rules.apply_policy(ledger, policy).where("kept").count()

    report = {
        row.rule: row for row in quality_rules.compute_ablations(ledger).collect()
    }
    for rule in RULES:
        enabled_mask = ~rule_mask(rule)
        ablated = QualityPolicy(
            3,
            CURRENT_POLICY.fatal & enabled_mask,
            CURRENT_POLICY.minor & enabled_mask,
            1,
        )
        assert report[rule].n_regained == count_kept(ablated) - count_kept(
            CURRENT_POLICY
        )
        assert report[rule].n_failed == sum(rule in failed for failed in CASES.values())
    assert report["repeated_lines"].always_with == rule_mask("odd_word_length")
    assert (report["shouting"].always_with, report["shouting"].ever_with) == (0, 4)


def test_unknown_rule_raises_value_error():
    with pytest.raises(ValueError, match="typo"):
        rule_mask("typo")


def plain_verdict(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    starts = [pos for pos, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
    repeated = {pos + offset for pos in starts for offset in range(5)}
    categories = [unicodedata.category(char) for char in text]
    n_words = len(words)
    word_chars = sum(map(len, words))
    n_symbols, n_dup_lines = sum(char in "#*$%&|<>" for char in text), len(lines) - len(
        set(lines)
    )
    n_letters = sum(category[0] in "LM" for category in categories)
    n_upper = categories.count("Lu")
    fatal = [n_words < 10, 5 * len(repeated) > n_words, 10 * n_symbols > n_words]
    minor = [
        not 2 * n_words <= word_chars <= 12 * n_words,
        2 * n_dup_lines > len(lines),
    ]
    added_fatal = [2 * n_letters < word_chars, 2 * n_upper > n_letters]
    bits = sum(failed << bit for bit, failed in enumerate(fatal + minor + added_fatal))
    kept = not any(fatal + added_fatal) and not all(minor)
    return (
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated),
        len(lines),
        n_letters,
        n_upper,
        bits,
        kept,
    )


def test_metrics_and_verdicts_match_python_reference_on_random_texts(spark):
    rng, texts = random.Random(0), []
    for n in range(300):
        fragments = [
            *(f"{word} " for word in generate_text(n, 9).split()),
            "a b c d e ",
            "ÉCLAT ",
            "e\u0301",
        ]
        fragments += [
            "<#",
            "1234",
            "🙂",
            "\N{NO-BREAK SPACE}",
            "\t",
            "\r\n",
            "\nok\nok\n",
        ]
        weights = [rng.random() ** 6 for _ in fragments]
        texts.append("".join(rng.choices(fragments, weights, k=n // 3)))
    verdicts = quality_rules.apply_policy(
        quality_rules.build_ledger(make_documents(spark, texts))
    )
    actual = collect_by_doc_id(
        verdicts, "struct(* EXCEPT (doc_id, failed_rules, policy_version))"
    )
    assert actual == list(map(plain_verdict, texts))
    assert all(
        any(row.failure_bits & rule_mask(rule) for row in actual) for rule in RULES
    )
