"""Count all frequent phrases exactly using multikey quicksort (Bentley and Sedgewick, 1997).

Every occurrence of a phrase starts a *suffix*: the words from there to the end of the clause,
capped at the maximum phrase length. Suffixes are hash-partitioned by their first two words into
logical partitions (*routes*), so that one task sees all occurrences of a phrase. The task splits
them three ways around a pivot word. The size of the group equal to the pivot is a phrase's count,
and any group below the minimum count is pruned without being sorted.

Three optimisations reduce shuffle size and skew without losing any occurrences:

- A suffix is truncated at its first word pair with a rare hash, which no frequent phrase contains.
- Each task deduplicates suffixes, weights them by count, and serialises them into one compressed
  *bundle* per partition.
- A partition with too many suffixes is repartitioned on a prefix that is one word longer.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from pulsegrid.llm.documents import stored, text_bytes
from pulsegrid.llm.packed import (
    PackedTexts,
    as_bytes,
    binary_array,
    byte_class,
    in_byte_class,
    lower_case_words,
    lengths_to_offsets,
    pack,
    concat_ranges,
)
from pulsegrid.session import shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# Clause terminators and other word delimiters.
_CLAUSE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"
_CLAUSE_END_CLASS = byte_class(_CLAUSE_ENDS)
_WORD_BYTES = byte_class(bytes(range(256)).translate(None, _CLAUSE_ENDS + _BLANKS))

_COUNTS_SCHEMA = "lang string, phrase binary, count long"
_PAIRS_SCHEMA = "lang string, route long, hashes binary, counts binary"
_BUNDLE_SCHEMA = (
    "lang string, lead int, route long, n_suffixes long, n_bytes long, packed binary"
)
_PARTITION_KEY = ["lang", "lead", "route"]
# Pairs and suffixes take far more memory than their text, so partitioning uses smaller batches.
_COUNT_BATCH_BYTES = 1 << 22
_PARTITION_BATCH_BYTES = 1 << 21
_CODEC = "zstd"
_BITS_PER_PAIR = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_WORD = -1


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    route_size: int = 1 << 19,
    max_filter_bits: int = 1 << 27,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns one ``count`` per ``lang`` and ``phrase``; the threshold applies per language. Matching
    ignores ASCII case, and phrases never span punctuation or line breaks. Overlapping occurrences
    all count. The count of the empty phrase is the total number of words in its language.

    A task sorts at most ``route_size`` suffixes at a time, and the broadcast filter of frequent
    pairs is capped at ``max_filter_bits``. Neither setting affects the result.
    """
    spark = docs.sparkSession
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_bytes().alias("data"))

    def aggregate_frequent(partial_counts: DataFrame) -> DataFrame:
        totals = partial_counts.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        return totals.where(col("count") >= min_count)

    word_counts = stored(
        aggregate_frequent(texts.mapInArrow(_count_words, _COUNTS_SCHEMA)),
        "frequent-words",
    )
    max_lang_words = word_counts.agg(F.max("count")).first()[0] or 0
    n_routes = max(
        shuffle_partitions(spark), math.ceil(1.5 * max_lang_words / route_size)
    )
    pair_filter = _build_pair_filter(texts, n_routes, min_count, max_filter_bits)
    partition_fn = partial(
        _partition_suffixes,
        pair_filter=pair_filter,
        max_words=max_words,
        n_routes=n_routes,
    )

    bundles = texts.mapInArrow(partition_fn, _BUNDLE_SCHEMA)
    counts = [word_counts]
    unskewed_bundles = []
    while True:
        bundles = stored(bundles, "bundles")
        partition_sizes = bundles.groupBy(*_PARTITION_KEY).agg(
            F.sum("n_suffixes").alias("load")
        )
        skewed_keys = stored(
            partition_sizes.where(col("load") > route_size), "crowded-routes"
        )
        if skewed_keys.isEmpty():
            break
        unskewed_bundles.append(bundles.join(skewed_keys, _PARTITION_KEY, "left_anti"))
        skewed_bundles = bundles.join(skewed_keys, _PARTITION_KEY, "left_semi")
        counts.append(
            aggregate_frequent(
                skewed_bundles.mapInArrow(_count_leading_words, _COUNTS_SCHEMA)
            )
        )
        bundles = skewed_bundles.mapInArrow(
            partial(_repartition_by_next_word, n_routes=n_routes), _BUNDLE_SCHEMA
        )

    def count_partition_phrases(partition: pa.Table) -> pa.Table:
        return _count_partition(partition, min_count)

    partitions = reduce(DataFrame.unionByName, unskewed_bundles, bundles)
    partitions = partitions.repartition(
        shuffle_partitions(spark), *_PARTITION_KEY
    ).groupBy(*_PARTITION_KEY)
    counts.append(partitions.applyInArrow(count_partition_phrases, _COUNTS_SCHEMA))
    return reduce(DataFrame.unionByName, counts).withColumn(
        "phrase", expr("string(phrase)")
    )


def _build_pair_filter(
    texts: DataFrame, n_routes: int, min_count: int, max_bits: int
) -> Broadcast:
    """Build and broadcast a bitmap of frequent word pairs. False positives only cost time."""

    def find_frequent_hashes(partition: pa.Table) -> pa.Table:
        hashes, counts = (
            pack(partition[name].combine_chunks()).data for name in ("hashes", "counts")
        )
        distinct, inverse = np.unique(hashes.view(np.uint32), return_inverse=True)
        is_frequent = np.bincount(inverse, counts.view(np.uint32)) >= min_count
        return pa.table({"hash": distinct[is_frequent].astype(np.int64)})

    spark = texts.sparkSession
    pairs = texts.mapInArrow(
        partial(_partition_pairs, n_routes=n_routes), _PAIRS_SCHEMA
    )
    partitions = pairs.repartition(shuffle_partitions(spark), "lang", "route").groupBy(
        "lang", "route"
    )
    frequent_pairs = stored(
        partitions.applyInArrow(find_frequent_hashes, "hash long"), "frequent-pairs"
    )
    bitmap = np.zeros(
        min(_BITS_PER_PAIR * frequent_pairs.count(), max_bits) // 64 + 1, np.int64
    )
    nonzero_cells = (
        frequent_pairs.groupBy(expr(f"(hash DIV 64) % {len(bitmap)}").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(hash % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return spark.sparkContext.broadcast(bitmap)


class Suffixes(NamedTuple):
    """Suffixes stored as slices of ``words``, a sequence of indices into ``vocabulary``.

    Suffix *i* spans ``lengths[i]`` words from ``starts[i]`` and occurs ``weights[i]`` times.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> "Suffixes":
        """Filter the suffixes by a boolean mask."""
        return Suffixes(
            self.vocabulary, self.words, *(field[mask] for field in self[2:])
        )

    def leading_hashes(self, n_words: int) -> np.ndarray:
        """Hash the first ``n_words`` words of each suffix, deterministically across tasks."""
        checksums = np.fromiter(map(zlib.crc32, as_bytes(self.vocabulary)), np.uint64)
        hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(n_words):
            hashes = (
                hashes + checksums[self.words[self.starts + offset]]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the given word ranges into space-separated phrases."""
        return _join_strings(
            self.vocabulary.take(self.words[concat_ranges(starts, lengths)]),
            lengths,
            b" ",
        )


def frequent_prefixes(suffixes: Suffixes, min_count: int) -> Iterator[np.ndarray]:
    """Run multikey quicksort, yielding the stacked starts, lengths and counts of frequent phrases.

    Each iteration splits all active groups at once. ``group_ids`` numbers them in sorted order,
    and ``depth`` holds the length in words of each group's known common prefix.
    """
    permutation = np.random.default_rng(0).permutation(len(suffixes.starts))
    pointers = suffixes.starts[permutation]
    weights = suffixes.weights[permutation].astype(np.float64)
    ends = pointers + suffixes.lengths[permutation]
    words = np.append(suffixes.words, _NO_WORD)
    keys = words[pointers]
    group_ids = np.zeros(len(pointers), np.int64)
    depth = np.zeros(1, np.int64)
    while len(pointers):
        pivots = np.empty(len(depth), np.int64)
        pivots[group_ids] = np.arange(len(group_ids))
        pivot_keys = keys[pivots]
        side = np.sign(keys - pivot_keys[group_ids])
        group_ids = 3 * group_ids + side + 1
        sizes = (
            np.bincount(group_ids, weights, 3 * len(depth))
            .astype(np.int64)
            .reshape(-1, 3)
        )
        is_active = sizes >= max(min_count, 1)
        is_active[:, 1] &= pivot_keys != _NO_WORD
        yield np.stack([pointers[pivots] - depth, depth + 1, sizes[:, 1]])[
            :, is_active[:, 1]
        ]

        equal = np.flatnonzero((side == 0) & (keys != _NO_WORD))
        pointers[equal] += 1
        keys[equal] = np.where(
            pointers[equal] < ends[equal], words[pointers[equal]], _NO_WORD
        )
        depth = (depth[:, None] + (0, 1, 0))[is_active]
        remaining = is_active.ravel()[group_ids]
        group_ids = (np.cumsum(is_active) - 1)[group_ids]
        if not remaining.all():
            remaining = np.flatnonzero(remaining)
            group_ids = group_ids[remaining]
            pointers = pointers[remaining]
            ends = ends[remaining]
            keys = keys[remaining]
            weights = weights[remaining]


def _split_by_language(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[tuple[str, PackedTexts]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        lang_ids = languages.indices.to_numpy()
        lengths = pc.binary_length(batch["data"]).to_numpy()
        groups = np.split(
            np.argsort(lang_ids, kind="stable"), np.cumsum(np.bincount(lang_ids))
        )
        for lang, row_indices in zip(languages.dictionary.to_pylist(), groups):
            chunk_ids = lengths_to_offsets(lengths[row_indices])[:-1] // n_bytes
            for chunk_rows in np.split(
                row_indices, np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                yield lang, pack(batch["data"].take(chunk_rows))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _split_by_language(batches, _COUNT_BATCH_BYTES):
        words, _ = lower_case_words(texts, _WORD_BYTES)
        yield _to_counts_batch(lang, *words.value_counts().flatten())
        yield _to_counts_batch(lang, pa.array([b""]), [len(words)])


def _word_pairs(texts: PackedTexts) -> Suffixes:
    """Return all pairs of adjacent words (bigrams) within each clause."""
    words, word_offsets = lower_case_words(texts, _WORD_BYTES)
    is_clause_start = np.zeros(len(word_offsets) + 1, bool)
    is_clause_start[
        word_offsets.searchsorted(
            np.flatnonzero(in_byte_class(texts.data, _CLAUSE_END_CLASS))
        )
    ] = True
    is_clause_start[word_offsets.searchsorted(texts.offsets)] = True
    starts = np.flatnonzero(~is_clause_start[1:])
    return Suffixes(
        *_dictionary_encode(words),
        starts,
        np.full_like(starts, 2),
        np.ones_like(starts),
    )


def _partition_pairs(
    batches: Iterator[pa.RecordBatch], n_routes: int
) -> Iterator[pa.RecordBatch]:
    for lang, texts in _split_by_language(batches, _PARTITION_BATCH_BYTES):
        hashes, counts = np.unique(
            _word_pairs(texts).leading_hashes(2), return_counts=True
        )
        partition_ids, sizes = np.unique(
            _hash_to_partition(hashes, n_routes), return_counts=True
        )
        packed = {
            name: binary_array(values.astype(np.uint32).view(np.uint8), 4 * sizes)
            for name, values in (("hashes", hashes), ("counts", counts))
        }
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(partition_ids)),
                "route": partition_ids,
                **packed,
            }
        )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    pair_filter: Broadcast,
    max_words: int,
    n_routes: int,
) -> Iterator[pa.RecordBatch]:
    bitmap = pair_filter.value
    for lang, texts in _split_by_language(batches, _PARTITION_BATCH_BYTES):
        pairs = _word_pairs(texts)
        hashes = pairs.leading_hashes(2).astype(np.uint32)
        pairs = pairs.where(bitmap[hashes // 64 % len(bitmap)] >> hashes % 64 & 1 == 1)
        # Extend each suffix to the end of its run of consecutive frequent pairs.
        run_ends = np.flatnonzero(np.diff(pairs.starts, append=-1) != 1)
        n_following = np.repeat(run_ends, np.diff(run_ends, prepend=-1)) - np.arange(
            len(pairs.starts)
        )
        suffixes = pairs._replace(lengths=np.minimum(2 + n_following, max_words))
        yield _serialize_bundles(lang, suffixes, 2, n_routes)


def _repartition_by_next_word(
    batches: Iterator[pa.RecordBatch], n_routes: int
) -> Iterator[pa.RecordBatch]:
    for lang, prefix_len, suffixes in _iter_bundles(batches):
        yield _serialize_bundles(lang, suffixes, prefix_len + 1, n_routes)


def _hash_to_partition(hashes: np.ndarray, n_routes: int) -> np.ndarray:
    """Map hashes to partition ids using their upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * n_routes >> 32).astype(np.int64)


def _count_leading_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the prefixes `_repartition_by_next_word` splits across partitions."""
    for lang, prefix_len, suffixes in _iter_bundles(batches):
        prefixes = suffixes.spell(
            suffixes.starts, np.full_like(suffixes.starts, prefix_len)
        )
        phrases, phrase_ids = _dictionary_encode(prefixes)
        yield _to_counts_batch(
            lang, phrases, np.bincount(phrase_ids, suffixes.weights).astype(np.int64)
        )


def _count_partition(partition: pa.Table, min_count: int) -> pa.Table:
    lang, prefix_len, suffixes = _deserialize_bundles(
        partition.combine_chunks().to_batches()[0]
    )
    candidates = np.hstack(list(frequent_prefixes(suffixes, min_count)))
    # Drop phrases shorter than the partitioning prefix, as they also occur in other partitions.
    starts, lengths, counts = candidates[:, candidates[1] >= prefix_len]
    return pa.table(_to_counts_batch(lang, suffixes.spell(starts, lengths), counts))


def _serialize_bundles(
    lang: str, suffixes: Suffixes, prefix_len: int, n_routes: int
) -> pa.RecordBatch:
    """Serialise the distinct suffixes of at least ``prefix_len`` words as one row per partition."""
    suffixes = suffixes.where(suffixes.lengths >= prefix_len)
    distinct, suffix_ids = _dictionary_encode(
        suffixes.spell(suffixes.starts, suffixes.lengths)
    )
    weights = np.bincount(suffix_ids, suffixes.weights).astype(np.uint32)
    partition_ids = np.empty(len(distinct), np.int64)
    partition_ids[suffix_ids] = _hash_to_partition(
        suffixes.leading_hashes(prefix_len), n_routes
    )
    sort_order = np.argsort(partition_ids)
    partition_ids, sizes = np.unique(partition_ids, return_counts=True)
    texts = as_bytes(_join_strings(distinct.take(sort_order), sizes, b"\n"))
    weights = np.split(weights[sort_order], sizes.cumsum())
    payloads = [
        bundle_weights.tobytes() + text for bundle_weights, text in zip(weights, texts)
    ]
    compressed = [pa.compress(payload, _CODEC, asbytes=True) for payload in payloads]
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(partition_ids)),
            "lead": np.full(len(partition_ids), prefix_len, np.int32),
            "route": partition_ids,
            "n_suffixes": sizes,
            "n_bytes": pa.array(map(len, payloads), pa.int64()),
            "packed": pa.array(compressed, pa.binary()),
        }
    )


def _iter_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Suffixes]]:
    return (
        _deserialize_bundles(batch.slice(row, 1))
        for batch in batches
        for row in range(batch.num_rows)
    )


def _deserialize_bundles(bundles: pa.RecordBatch) -> tuple[str, int, Suffixes]:
    """Deserialise bundles from one partition into their language, prefix length and suffixes."""
    weights, texts = [], []
    for bundle in bundles.to_pylist():
        payload = pa.decompress(
            bundle["packed"], bundle["n_bytes"], _CODEC, asbytes=True
        )
        weights.append(np.frombuffer(payload, np.uint32, bundle["n_suffixes"]).copy())
        texts.append(payload[weights[-1].nbytes :])
    suffix_words = pc.split_pattern(
        pc.split_pattern(pa.array(texts), b"\n").flatten(), b" "
    )
    offsets = suffix_words.offsets.to_numpy().astype(np.int64)
    vocabulary, words = _dictionary_encode(suffix_words.flatten().cast(pa.binary()))
    suffixes = Suffixes(
        vocabulary, words, offsets[:-1], np.diff(offsets), np.concatenate(weights)
    )
    return bundles["lang"][0].as_py(), bundles["lead"][0].as_py(), suffixes


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _join_strings(values: pa.Array, sizes: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(sizes), values), separator
    )


def _to_counts_batch(
    lang: str, phrases: pa.Array, counts: np.ndarray | list[int]
) -> pa.RecordBatch:
    languages = pa.repeat(lang, len(phrases))
    return pa.record_batch({"lang": languages, "phrase": phrases, "count": counts})
