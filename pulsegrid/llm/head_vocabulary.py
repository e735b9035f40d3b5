"""Compute CRC-32 hashes of word n-grams without rehashing the bytes of frequent words.

CRC is linear: the CRC of a prefix followed by a word combines the word's CRC with the prefix's CRC
shifted by one zero byte per byte of the word. The *head* (the corpus's frequent words and bigrams)
is therefore hashed once and broadcast, and appending a head word to an n-gram takes four table
lookups. *Tail* words are hashed directly. Both paths produce the same hash, so the choice of head
vocabulary only affects performance.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc

from pulsegrid.llm.packed import (
    as_bytes,
    split_by_bytes,
    byte_class,
    lower_case_words,
    pack,
)

# A word consists of digits, letters and any non-ASCII bytes.
WORD_BYTES = byte_class(bytes(b for b in range(256) if b > 0x7F or chr(b).isalnum()))

_MAX_HEAD_WORD_BYTES = 32
_BYTES_PER_BATCH = 1 << 22


class HeadVocabulary:
    """Precomputed CRCs for distinct ``words`` and the bigrams in ``zip(firsts, seconds)``."""

    def __init__(self, words: pa.Array, firsts: pa.Array, seconds: pa.Array):
        self._words = words
        # The last entry is a sentinel for tail words, which have index -1.
        word_bytes = [*as_bytes(words), b""]
        self._word_crcs = np.array([zlib.crc32(word) for word in word_bytes], np.uint32)
        self._word_lengths = np.array([len(word) for word in word_bytes])
        self._pairs = pa.array(
            self._pair_keys(self._numbers(firsts), self._numbers(seconds))
        )
        bigrams = map(b" ".join, zip(as_bytes(firsts), as_bytes(seconds)))
        self._pair_crcs = np.array([*map(zlib.crc32, bigrams), 0], np.uint32)
        self._after_space = np.array(
            [zlib.crc32(b" ", byte) for byte in range(256)], np.uint32
        )
        self._after_zeros = _build_crc_shift_tables(self._word_lengths.max())

    def run_crcs(self, words: pa.Array, max_words: int) -> Iterator[np.ndarray]:
        """Yield the CRCs of the space-joined n-grams ending at each word, for n = 1..``max_words``.

        Values are undefined at positions with fewer than n - 1 preceding words.
        """
        word_ids = self._numbers(words)
        in_head = word_ids >= 0
        tail_idx = np.flatnonzero(~in_head)
        tail_words = as_bytes(words.take(tail_idx))
        crcs = self._word_crcs[word_ids]
        crcs[tail_idx] = np.fromiter(
            map(zlib.crc32, tail_words), np.uint32, len(tail_idx)
        )
        yield crcs
        for n_words in range(2, max_words + 1):
            prefix_crcs = np.roll(self._after_space[crcs & 0xFF] ^ (crcs >> 8), 1)
            if n_words == 2:
                keys = self._pair_keys(np.roll(word_ids, 1), word_ids)
                pair_ids = _lookup_indices(pa.array(keys), self._pairs)
                crcs = self._pair_crcs[pair_ids]
                head_idx = np.flatnonzero(in_head & (pair_ids < 0))
            else:
                crcs = np.empty_like(prefix_crcs)
                head_idx = np.flatnonzero(in_head)
            crcs[head_idx] = self._extend(prefix_crcs[head_idx], word_ids[head_idx])
            tail_crcs = map(zlib.crc32, tail_words, prefix_crcs[tail_idx].tolist())
            crcs[tail_idx] = np.fromiter(tail_crcs, np.uint32, len(tail_idx))
            yield crcs

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return _lookup_indices(words, self._words)

    def _pair_keys(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        return firsts * (len(self._words) + 1) + seconds

    def _extend(self, prefix_crcs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        crcs = self._word_crcs[numbers]
        offsets = self._word_lengths[numbers] << 8
        for byte_idx, table in enumerate(self._after_zeros):
            crcs ^= table[offsets + ((prefix_crcs >> 8 * byte_idx) & 0xFF)]
        return crcs


def fit_head_vocabulary(texts: DataFrame, size: int) -> HeadVocabulary:
    """Fit a vocabulary of the top ``size`` short words and bigrams in the binary column ``data``.

    Each chunk of texts emits only features with a relative frequency of at least 1 / ``size``. Any
    feature that meets this threshold globally also meets it in at least one chunk, and the long
    tail is never shuffled.
    """
    schema = "first binary, second binary, n long"
    head = (
        texts.mapInArrow(partial(_frequent_features, size=size), schema)
        .groupBy("first", "second")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), asc_nulls_first("second"), "first")
        .limit(size)
        .toArrow()
    )
    first, second = (
        head[name].combine_chunks().cast(pa.binary()) for name in ("first", "second")
    )
    is_pair = second.is_valid()
    return HeadVocabulary(
        first.filter(second.is_null()), first.filter(is_pair), second.drop_null()
    )


def _frequent_features(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch, "data", _BYTES_PER_BATCH):
            encoded = lower_case_words(pack(chunk["data"]), WORD_BYTES)[
                0
            ].dictionary_encode()
            words = encoded.dictionary
            word_ids = encoded.indices.to_numpy().astype(np.int64)
            counts = np.bincount(word_ids)
            is_short = pc.binary_length(words).to_numpy() <= _MAX_HEAD_WORD_BYTES
            is_frequent = is_short & (counts * size >= len(word_ids))
            nulls = pa.nulls(is_frequent.sum(), pa.binary())
            yield pa.record_batch(
                {
                    "first": words.filter(is_frequent),
                    "second": nulls,
                    "n": counts[is_frequent],
                }
            )
            is_eligible = is_frequent[word_ids]
            keys = (word_ids[:-1] << 32 | word_ids[1:])[
                is_eligible[:-1] & is_eligible[1:]
            ]
            keys, counts = np.unique(keys, return_counts=True)
            is_frequent = counts * size >= len(word_ids)
            first, second = map(words.take, np.divmod(keys[is_frequent], 1 << 32))
            yield pa.record_batch(
                {"first": first, "second": second, "n": counts[is_frequent]}
            )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _build_crc_shift_tables(max_length: int) -> np.ndarray:
    """Build lookup tables that shift a CRC state by up to ``max_length`` zero bytes.

    There is one table per byte of the state, indexed by 256 * length + byte value.
    """
    paddings = [bytes(length) for length in range(max_length + 1)]
    return np.array(
        [
            [
                zlib.crc32(padding, value << 8 * byte_idx) ^ zlib.crc32(padding)
                for padding in paddings
                for value in range(256)
            ]
            for byte_idx in range(4)
        ],
        np.uint32,
    )
