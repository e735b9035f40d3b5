"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Bytes are first encoded with a prefix code of nibbles (4 bits), in which frequent bytes take one
nibble. The encoding is lossless and nearly halves the number of bits to predict.

Each bit is predicted once per context: the preceding nibbles for each of the `ORDERS`, and the
current word prefix. Contexts are hashed into one table, whose slots hold check bits and log odds
estimated from the training counts. A gated mixer combines the predictions, and a table indexed by
the previous nibble and the bits since then refines them. Both are updated online, always after
predicting. Their state is reset for each text, so a score does not depend on any other row.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Context lengths and the maximum length of a word prefix, both in nibbles.
ORDERS = (4, 6)
HISTORY = 16
# The nibble reserved for the space character. Texts are treated as left-padded with spaces.
SPACE_DIGIT = 0
CHECK_BITS = 8
# Slot layout: one byte of check bits, then a byte of log odds for each of a nibble's 15 prefixes.
SLOT_BYTES = 16
LOG_ODDS_UNIT = np.float32(0.1)

# Number of nibbles predicted between weight updates.
STEP_DIGITS = 128
# Each context has a gate that adds its row of weights when its absolute log odds reach a threshold.
GATE_THRESHOLDS = np.float32([0, 0.05, 2.95])
FIRST_WEIGHTS = np.float32([[0.7, 0.3, 0.15], [-0.35, 0.35, -0.05], [-0.1, -0.05, 0.3]])
WEIGHT_RATE, WEIGHT_INERTIA = 0.03, 4000
REFINEMENT_RATE, REFINEMENT_INERTIA = 0.5, 64
MAX_LOGIT = 12

_LANES = 128
_REFINEMENTS = 16 * SLOT_BYTES
_PRIOR_COUNT = 0.4
_PAD_DIGIT = 16
_ORDER_MASKS = np.array([[16**order - 1] for order in ORDERS], np.uint64)
# Odd multipliers that give each context type its own hash function.
_MULTIPLIERS = np.uint64(
    [[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0xD6E8FEB86659FD93]]
)
_LOW_BITS = np.uint64(int("1" * HISTORY, 16))

# Indexed by [nibble, bit]: the bit as a sign, and the slot byte selected by the preceding bits.
_DIGITS = np.arange(_PAD_DIGIT + 1)[:, None]
_SIGNS = np.float32(
    (2 * (_DIGITS >> np.arange(3, -1, -1) & 1) - 1) * (_DIGITS < _PAD_DIGIT)
)
_NODES = (_DIGITS | _PAD_DIGIT) >> np.arange(4, 0, -1)
# Indexed by [16 * previous nibble + nibble, bit]: the cell in the refinement table.
_CELLS = (SLOT_BYTES * _DIGITS[:-1, None] + _NODES[:-1]).reshape(-1, 4)

# Sorted distinct events and their counts. An event packs a context hash and the next nibble.
Events = tuple[np.ndarray, np.ndarray]


def build_prefix_code(byte_counts: np.ndarray) -> np.ndarray:
    """Build padded codewords: one nibble for space and the top 12 bytes, two for 30, else three."""
    nibbles = range(1, 16)
    codewords = [
        *((nibble,) for nibble in (SPACE_DIGIT, *nibbles[:12])),
        *((first, second) for first in (13, 14) for second in nibbles),
        *((15, second, third) for second in nibbles for third in nibbles),
    ]
    code = np.full((256, 4), _PAD_DIGIT, np.uint8)
    ranked_bytes = sorted(
        range(256), key=lambda byte: (byte != ord(" "), -byte_counts[byte])
    )
    for byte, codeword in zip(ranked_bytes, codewords):
        code[byte, : len(codeword)] = codeword
    return code


def spell(text: bytes, code: np.ndarray) -> bytes:
    """Encode a text as nibbles using a code from `build_prefix_code`."""
    padded = code.view(np.uint32).take(np.frombuffer(text, np.uint8))
    return padded.tobytes().translate(None, bytes([_PAD_DIGIT]))


def summed(*parts: Events) -> Events:
    """Sort and deduplicate events, summing the counts of duplicates."""
    events, counts = map(np.concatenate, zip(*parts))
    sort_order = np.argsort(events, kind="stable" if len(parts) > 1 else None)
    events = events[sort_order]
    group_starts = np.flatnonzero(np.diff(events, prepend=-1))
    return events[group_starts], np.add.reduceat(counts[sort_order], group_starts)


def order_events(texts: Sequence[bytes], table_bits: int) -> Events:
    """Count the (context, next nibble) events in the encoded texts for each of the `ORDERS`."""
    nibbles = _concat_with_padding(texts, gap=HISTORY)
    ngrams = _pack_digits(nibbles, 8)[nibbles[7:] != _PAD_DIGIT] & (
        16 ** (max(ORDERS) + 1) - 1
    )
    ngrams, counts = np.unique(ngrams, return_counts=True)
    parts = []
    for order, multiplier in reversed([*zip(ORDERS, _MULTIPLIERS)]):
        if order < max(ORDERS):
            suffix_counts = np.bincount(
                ngrams & (16 ** (order + 1) - 1), counts
            ).astype(np.int64)
            ngrams = np.flatnonzero(suffix_counts)
            counts = suffix_counts[suffix_counts > 0]
        hashes = _hashed((ngrams >> 4).astype(np.uint64), multiplier, table_bits)
        parts.append((hashes << 4 | ngrams & 15, counts))
    return summed(tuple(map(np.concatenate, zip(*parts))))


def word_events(nibbles: bytes, counts: np.ndarray, table_bits: int) -> Events:
    """Count the (word prefix, next nibble) events in encoded words, weighted by ``counts``."""
    padded = _concat_with_padding([nibbles], gap=HISTORY)[:-HISTORY]
    hashes = _hashed(
        _current_word_prefix(_pack_digits(padded[:-1], HISTORY)),
        _MULTIPLIERS[-1],
        table_bits,
    )
    return summed(((hashes << 4 | padded[HISTORY:])[counts > 0], counts[counts > 0]))


def build_slots(
    events: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return slot indices and slot contents, given all events that hash to those slots.

    On a hash collision, the most frequent context gets the slot. The check bits let lookups detect
    a miss for evicted and unseen contexts.
    """
    contexts, context_indices = np.unique(events >> 4, return_inverse=True)
    ranked = np.lexsort((-np.bincount(context_indices, counts), contexts >> CHECK_BITS))
    slots, group_starts = np.unique(contexts[ranked] >> CHECK_BITS, return_index=True)
    context_rows = np.full(len(contexts), len(slots))
    context_rows[ranked[group_starts]] = np.arange(len(slots))
    node_counts = np.zeros((len(slots) + 1, _PAD_DIGIT))
    node_counts[context_rows[context_indices], events & 15] = counts

    content = np.empty((len(slots), SLOT_BYTES), np.int8)
    content[:, 0] = contexts[ranked[group_starts]].astype(np.int8)
    for n_nodes in (8, 4, 2, 1):
        zeros = node_counts[: len(slots), ::2]
        ones = node_counts[: len(slots), 1::2]
        log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        quantized = np.rint(log_odds.clip(-MAX_LOGIT, MAX_LOGIT) / LOG_ODDS_UNIT)
        content[:, n_nodes : 2 * n_nodes], node_counts = quantized, zeros + ones
    return slots, content


def code_lengths(texts: Sequence[bytes], table: np.ndarray) -> np.ndarray:
    """Return each encoded text's code length in bits. Texts are batched by length, one per lane."""
    lengths = np.array([len(text) for text in texts], np.int64)
    longest_first = np.argsort(-lengths)
    bits = np.zeros(len(texts))
    for batch_start in range(0, len(texts), _LANES):
        lanes = longest_first[batch_start : batch_start + _LANES]
        gap = HISTORY + STEP_DIGITS
        windows = sliding_window_view(
            _concat_with_padding([texts[lane] for lane in lanes], gap), gap
        )
        lane_lengths = lengths[lanes]
        mixer = _Mixer(len(lanes))
        starts = (lane_lengths + gap).cumsum() - lane_lengths - HISTORY
        for offset in range(0, lane_lengths[0], STEP_DIGITS):
            n_active = np.count_nonzero(lane_lengths > offset)
            nibbles = windows[starts[:n_active] + offset]
            inputs = predict_log_odds(nibbles, table).reshape(
                n_active, len(_MULTIPLIERS), -1
            )
            signs = _SIGNS.take(nibbles[:, HISTORY:], axis=0).reshape(n_active, -1)
            cells = _CELLS.take(
                _pack_digits(nibbles[:, HISTORY - 1 :], 2), axis=0
            ).reshape(n_active, -1)
            bits[lanes[:n_active]] += mixer.code(inputs, signs, cells)
    # Subtract the padding, each bit of which added exactly one bit to the code length.
    return bits - 4 * (-lengths % STEP_DIGITS)


def predict_log_odds(nibbles: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return log odds by [lane, context, position, bit] for the nibbles after the first `HISTORY`.

    A context that is missing from the table predicts 0.
    """
    histories = _pack_digits(nibbles[:, :-1], HISTORY)[:, None]
    contexts = np.concatenate(
        [histories & _ORDER_MASKS, _current_word_prefix(histories)], axis=1
    )
    hashes = _hashed(contexts, _MULTIPLIERS, len(table).bit_length() - 1)
    slots = table.view("<u8").take(hashes >> CHECK_BITS, axis=0)
    # Pack the bytes of a nibble's four `_NODES` into one 32-bit integer.
    nibble = (nibbles[:, None, HISTORY:] & 15).astype(np.uint32)
    first_word, second_word = (slots.view("<u4")[..., i].copy() for i in (0, 1))
    quantized = (slots[..., 1] >> (nibble >> 1) * np.uint64(8)).astype("<u4") << 24
    quantized |= (second_word >> (nibble >> 2) * 8 & 0xFF) << 16
    quantized |= first_word >> (nibble >> 3) * 8 + 8 & 0xFF00
    quantized |= first_word >> 8 & 0xFF
    quantized *= first_word.astype(np.uint8) == hashes.astype(np.uint8)
    return quantized[..., None].view(np.int8) * LOG_ODDS_UNIT


def _concat_with_padding(texts: Sequence[bytes], gap: int) -> np.ndarray:
    """Concatenate encoded texts, with padding before, between and after them."""
    return np.frombuffer(bytes([_PAD_DIGIT] * gap).join([b"", *texts, b""]), np.uint8)


def _pack_digits(nibbles: np.ndarray, window_size: int) -> np.ndarray:
    """Pack each sliding window along the last axis into one integer. Padding counts as spaces."""
    packed, length = nibbles & 15, 1
    while length < window_size:
        shifted = packed[..., :-length].astype(f"u{length}") << 4 * length
        packed = shifted | packed[..., length:]
        length = 2 * length
    return packed


def _current_word_prefix(histories: np.ndarray) -> np.ndarray:
    """Keep the nibbles after the last space. A subtraction borrow finds the lowest zero nibble."""
    zero_flags = (histories - _LOW_BITS) & ~histories & (_LOW_BITS << 3)
    return histories & (zero_flags ^ (zero_flags - 1))


def _hashed(
    contexts: np.ndarray, multiplier: np.ndarray, table_bits: int
) -> np.ndarray:
    """Hash each context to a slot index (high bits) and check bits (low bits)."""
    return ((contexts + 1) * multiplier >> (64 - table_bits - CHECK_BITS)).view(
        np.int64
    )


class _AdaGradOptimizer:
    """Per-lane parameters that are updated with AdaGrad."""

    def __init__(
        self,
        first: np.ndarray,
        n_lanes: int,
        learning_rate: float,
        initial_accumulator: float,
    ):
        self.values = np.repeat(first[None], n_lanes, axis=0)
        self._squares = np.full_like(self.values, initial_accumulator)
        self._rate = learning_rate

    def learn(self, gradient: np.ndarray) -> None:
        """Apply one update step to the first ``len(gradient)`` lanes."""
        accumulator = self._squares[: len(gradient)]
        accumulator += gradient * gradient
        self.values[: len(gradient)] += self._rate * gradient / np.sqrt(accumulator)


class _Mixer:
    """The adaptive part of the model, vectorized over a batch of texts."""

    def __init__(self, n_lanes: int):
        self._weights = _AdaGradOptimizer(
            FIRST_WEIGHTS, n_lanes, WEIGHT_RATE, WEIGHT_INERTIA
        )
        initial_biases = np.zeros(_REFINEMENTS, np.float32)
        self._refinements = _AdaGradOptimizer(
            initial_biases, n_lanes, REFINEMENT_RATE, REFINEMENT_INERTIA
        )
        self._first_cells = _REFINEMENTS * np.arange(n_lanes)[:, None]

    def code(
        self, inputs: np.ndarray, signs: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Predict each lane's next bits, update the parameters, and return the code lengths.

        ``signs`` is 1 for a one, -1 for a zero, and 0 past the end of the text. ``cells`` holds
        each bit's index into the refinement table.
        """
        n_lanes = len(signs)
        gates = (np.abs(inputs) >= GATE_THRESHOLDS[:, None]).astype(np.float32)
        logits = np.einsum(
            "lgb,lgb->lb", self._weights.values[:n_lanes] @ inputs, gates
        )
        logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
        cells = cells + self._first_cells[:n_lanes]
        refined_logits = logits + self._refinements.values.take(cells)

        probability = 1 / (1 + np.exp(-signs * refined_logits))
        errors = signs * (1 - probability)
        self._weights.learn(
            np.vecdot((gates * errors[:, None])[:, :, None], inputs[:, None])
        )
        cell_gradients = np.bincount(
            cells.ravel(), errors.ravel(), n_lanes * _REFINEMENTS
        )
        self._refinements.learn(cell_gradients.reshape(n_lanes, -1).astype(np.float32))
        partial_products = probability.reshape(n_lanes, 4, -1).prod(axis=1)
        return -np.log2(partial_products).sum(axis=1)
