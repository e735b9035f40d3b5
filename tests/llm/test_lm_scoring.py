"""Tests for the context-mixing model: normalization, training and online adaptation."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from pulsegrid.llm import context_mixing
from pulsegrid.llm.lm_scoring import score_documents
from tests.compare import assert_same
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text

TRAINING_TEXTS = [generate_text(seed, 300).encode() for seed in range(30)]
PREFIX_CODE = context_mixing.build_prefix_code(
    np.bincount(list(b"".join(TRAINING_TEXTS)), minlength=256)
)
ENCODED_TEXTS = [context_mixing.spell(text, PREFIX_CODE) for text in TRAINING_TEXTS]


def count_events(texts, table_bits):
    weighted_texts = ((text, np.ones(len(text), int)) for text in texts)
    word_events = (
        context_mixing.word_events(*pair, table_bits) for pair in weighted_texts
    )
    return context_mixing.summed(
        context_mixing.order_events(texts, table_bits), *word_events
    )


def build_model_table(texts, table_bits):
    table = np.zeros((1 << table_bits, context_mixing.SLOT_BYTES), np.int8)
    slots, slot_values = context_mixing.build_slots(*count_events(texts, table_bits))
    table[slots] = slot_values
    return table


def predictions_for(text, table):
    """Return the predicted log odds, indexed by [position, bit, context]."""
    digits = np.frombuffer(bytes(context_mixing.HISTORY) + text, np.uint8)
    return context_mixing.predict_log_odds(digits[None], table)[0].transpose(1, 2, 0)


def reference_bit_contexts(text):
    """Yield each bit with its context keys, which include the preceding bits of its digit."""
    padded = bytes(context_mixing.HISTORY) + text
    for pos, digit in enumerate(text):
        history = padded[pos : pos + context_mixing.HISTORY]
        contexts = [history[-order:] for order in context_mixing.ORDERS]
        contexts.append(history.rpartition(bytes([context_mixing.SPACE_DIGIT]))[2])
        for n in range(4):
            yield f"{digit:04b}"[n], [
                (f"{digit:04b}"[:n], *entry) for entry in enumerate(contexts)
            ]


def reference_log_odds(training_texts, text):
    events = (
        event for sample in training_texts for event in reference_bit_contexts(sample)
    )
    counts = Counter((bit, key) for bit, keys in events for key in keys)
    keys = [key for _, keys in reference_bit_contexts(text) for key in keys]
    return np.log([(counts["1", key] + 0.4) / (counts["0", key] + 0.4) for key in keys])


def scalar_code_length(text, table, model=context_mixing):
    """Return the code length in bits, using a non-vectorized reference mixer."""
    params = dict(np.ndenumerate(model.FIRST_WEIGHTS.astype(float)))
    squared_grad_sums = Counter()
    gradients = Counter()
    total_bits = 0
    inputs = predictions_for(text, table).reshape(4 * len(text), -1).tolist()
    for n, ((bit, keys), log_odds) in enumerate(
        zip(reference_bit_contexts(text), inputs), 1
    ):
        gates = np.flatnonzero(np.abs(log_odds) >= model.GATE_THRESHOLDS).tolist()
        features = {
            (gate, context): x for gate in gates for context, x in enumerate(log_odds)
        }
        logit = sum(params[key] * x for key, x in features.items())
        logit = max(-model.MAX_LOGIT, min(logit, model.MAX_LOGIT))
        bit_prefix, _, last_digits = keys[0]
        refinement_key = f"{last_digits[-1]} {bit_prefix}"
        prob_one = 1 / (1 + math.exp(-logit - params.get(refinement_key, 0)))
        total_bits -= math.log2(prob_one if bit == "1" else 1 - prob_one)
        for key, x in (features | {refinement_key: 1}).items():
            gradients[key] += (int(bit) - prob_one) * x
        while n % (4 * model.STEP_DIGITS) == 0 and gradients:
            key, grad = gradients.popitem()
            rate = model.REFINEMENT_RATE
            damping = model.REFINEMENT_INERTIA
            if isinstance(key, tuple):
                rate = model.WEIGHT_RATE
                damping = model.WEIGHT_INERTIA
            squared_grad_sums[key] += grad**2
            params[key] = params.get(key, 0) + rate * grad / math.sqrt(
                damping + squared_grad_sums[key]
            )
    return total_bits


@pytest.fixture(scope="module")
def table():
    return build_model_table(ENCODED_TEXTS, 22)


def test_byte_encoding_is_prefix_free():
    codewords = [
        context_mixing.spell(bytes([byte]), PREFIX_CODE) for byte in range(256)
    ]
    assert sum(b.startswith(a) for a, b in product(codewords, repeat=2)) == 256
    assert [context_mixing.SPACE_DIGIT in digits for digits in codewords].count(
        True
    ) == 1


def test_every_training_digit_is_counted_once_per_context():
    _, counts = count_events(ENCODED_TEXTS, 22)
    assert counts.sum() == len(b"".join(ENCODED_TEXTS)) * (
        len(context_mixing.ORDERS) + 1
    )


@pytest.mark.parametrize("n_digits", [0, context_mixing.STEP_DIGITS - 1, 700])
def test_continuation_probabilities_sum_to_one(table, n_digits):
    prefix = context_mixing.spell(generate_text(99, 200, "de").encode(), PREFIX_CODE)[
        :n_digits
    ]
    texts = [prefix, *(prefix + bytes(pair) for pair in product(range(16), repeat=2))]
    bits = context_mixing.code_lengths(texts, table)
    assert (2 ** (bits[0] - bits[1:])).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_adapts_online(table):
    german_text = context_mixing.spell(
        generate_text(0, 300, "de").encode(), PREFIX_CODE
    )
    single_bits, doubled_bits = context_mixing.code_lengths(
        [german_text, german_text * 2], table
    )
    assert doubled_bits - single_bits < 0.97 * single_bits


def test_in_domain_text_scores_best_and_held_out_rows_do_not_affect_training(spark):
    shuffled = "".join(
        random.Random(0).sample(generate_text(100), len(generate_text(100)))
    )
    held_out = [generate_text(100), shuffled, generate_text(101, lang="de")]
    texts = [text.decode() for text in TRAINING_TEXTS]
    scored = score_documents(make_documents(spark, held_out + texts), col("doc_id") < 3)
    in_domain, *out_of_domain = collect_by_doc_id(scored, "bits_per_byte")[:3]
    assert in_domain < 2.6 and min(out_of_domain) > 1.5 * in_domain

    modified_docs = make_documents(
        spark, [held_out[0], "other", "rows", *texts]
    ).repartition(5)
    rescored = score_documents(modified_docs, col("doc_id") < 3)
    assert_same(*(df.where("doc_id NOT IN (1, 2)") for df in (scored, rescored)))


def test_scores_are_independent_of_broadcast_token_limit(spark):
    docs = make_documents(spark, [text.decode() for text in TRAINING_TEXTS])
    assert_same(
        *(score_documents(docs, col("doc_id") < 3, common_tokens=n) for n in (9, 10**6))
    )


@pytest.mark.parametrize(("table_bits", "least_served"), [(22, 0.995), (12, 0.3)])
def test_context_lookup_returns_reference_log_odds_or_zero(table_bits, least_served):
    text = context_mixing.spell(
        f"{generate_text(0, 40)} {generate_text(99, 40)} {'x' * 30}".encode(),
        PREFIX_CODE,
    )
    predicted = predictions_for(
        text, build_model_table(ENCODED_TEXTS[:8], table_bits)
    ).ravel()
    is_match = abs(predicted - reference_log_odds(ENCODED_TEXTS[:8], text)) < 0.0501
    assert is_match.mean() > least_served
    assert (is_match | (predicted == 0)).mean() > 1 - 2 ** (
        1 - context_mixing.CHECK_BITS
    )


def test_scores_match_single_process_scalar_reference(spark):
    texts = [
        generate_text(99, 90),
        generate_text(0, 60, "de").upper(),
        "",
        *map(bytes.decode, TRAINING_TEXTS[:5]),
    ]
    normalized = [b" ".join([*text.encode().lower().split(), b"\n"]) for text in texts]
    code = context_mixing.build_prefix_code(
        np.bincount(list(b"".join(normalized[2:])), minlength=256)
    )
    encoded = [context_mixing.spell(text, code) for text in normalized]
    table = build_model_table(encoded[2:], 22)
    expected = [-scalar_code_length(text, table) * math.log10(2) for text in encoded]
    scored = score_documents(
        make_documents(spark, texts).repartition(3), col("doc_id") < 2
    )
    assert collect_by_doc_id(scored, "score") == pytest.approx(expected, rel=1e-4)
