"""Substring deduplication using content-defined chunking with a gear hash (Xia et al., 2014).

A chunk boundary is placed wherever the rolling hash is the minimum over a sliding range of
positions (as in winnowing, Schleimer et al., 2003). Boundaries depend only on nearby text, so an
insertion does not affect distant boundaries, and copies of a passage produce the same chunks
regardless of their offset.

Chunks are deduplicated by digest: each is matched to its first occurrence. Adjacent chunks whose
first occurrences are also adjacent form a *run*, and sufficiently long runs are removed.

A passage starts and ends inside chunks that differ between its copies, so runs are then extended to
their exact boundaries. This step uses *windows*, the shortest spans long enough to be removed.
Only windows around *open* chunks, the chunks at either end of a run, are compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    lag,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from pulsegrid.functions.frames import running_count
from pulsegrid.llm.documents import (
    DOC_KEY,
    code_points,
    remove_spans,
    rowwise_arrow_udf,
    join_skewed_totals,
    spread,
    stored,
    text_or_empty,
    with_results,
    to_working_rows,
)
from pulsegrid.llm.packed import split_by_bytes, lengths_to_offsets, concat_ranges

GEAR_CHARS = 16
GEAR_SHIFT = 2
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

# Inclusive code point ranges of scripts written without spaces between words.
UNSPACED_SCRIPTS = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Han and kana": (0x2E80, 0x9FFF),
    "compatibility ideographs": (0xF900, 0xFAFF),
    "full-width and half-width forms": (0xFF00, 0xFFEF),
    "further ideographs": (0x20000, 0x3FFFF),
}

_SCRIPT_EDGES = np.ravel(
    [(first, last + 1) for first, last in UNSPACED_SCRIPTS.values()]
)
_CHUNKS_SCHEMA = "digests array<long>, edges array<int>, size int, shortest_window int"
# Whitespace lookup table by code point. No code point at or beyond the last entry is whitespace.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_BYTES_PER_BATCH = 1 << 17
_PASSAGES_SCHEMA = (
    "doc_rank long, text_hash long, removed binary, repeated binary, windows binary,"
    " digests array<long>"
)
_EXTENDED_SCHEMA = "removed binary, repeated binary"
_REMOVAL_SCHEMA = (
    "remaining string, spans array<struct<start: int, end: int>>, n_repeated_chars long"
)

# A mark packs a span into one integer: its kind in the high bits, followed by its start and end.
_SHARED, _OPEN, _RUN, _ORIGIN = range(4)
_POSITION_BITS = 31


class _Limits(NamedTuple):
    min_words: int
    min_chars: int
    max_chunk: int

    @property
    def head(self) -> int:
        """Length of the passage prefix in which copies may be chunked differently.

        The corresponding suffix length is ``max_chunk``.
        """
        return GEAR_CHARS + self.max_chunk


def dedupe_substrings(
    docs: DataFrame, min_chars: int = 284, max_chunk: int = 64, min_words: int = 51
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words or ``min_chars`` characters.

    A passage is a duplicate if it also occurs in an earlier document or starts at an earlier offset
    in the same one. Passages consist of whole words of any length, except in `UNSPACED_SCRIPTS`,
    where they can start and end at any character. Whitespace after a word counts as one space.
    Chunks average about half of ``max_chunk`` characters.

    Returns the remaining ``text`` and its ``n_chars``, the removed ``spans`` as code point offsets
    into the original, ``n_removed_chars``, and ``n_repeated_chars``, which also counts a passage's
    first occurrence. Null texts stay null. See `pulsegrid.llm.documents` for how ids, ties,
    duplicate rows, other columns and empty tables are handled.
    """
    limits = _Limits(min_words, min_chars, max_chunk)
    rows = to_working_rows(docs)
    chunk_udf = rowwise_arrow_udf(partial(_chunk_text, limits=limits), _CHUNKS_SCHEMA)
    chunked = stored(
        rows.select(*DOC_KEY, spread(chunk_udf(text_or_empty()))), "chunks"
    )
    matches = stored(_collect_matches_by_document(chunked, limits), "matches")

    candidate_docs = rows.join(matches, DOC_KEY).select(
        *DOC_KEY, text_or_empty().alias("text"), "marks"
    )
    passages = candidate_docs.mapInArrow(
        partial(_locate_passages, limits=limits), _PASSAGES_SCHEMA
    )
    passages = stored(
        passages.where("length(repeated) + size(digests) > 0"), "passages"
    )
    extend_udf = rowwise_arrow_udf(_extend_passages, _EXTENDED_SCHEMA)
    extended = (
        passages.join(_first_windows_by_document(passages), DOC_KEY, "left")
        .select(
            *DOC_KEY, spread(extend_udf("removed", "repeated", "windows", "firsts"))
        )
        .where("length(repeated) > 0")
    )
    rows = rows.join(stored(extended.distinct(), "extended"), DOC_KEY, "left")
    affected_text = when(isnotnull("repeated"), col("text"))
    rows = rows.select(
        "*",
        spread(
            rowwise_arrow_udf(_cut, _REMOVAL_SCHEMA)(
                affected_text, "removed", "repeated"
            )
        ),
    )
    text = coalesce("remaining", "text")
    n_removed = coalesce(length("text") - length("remaining"), lit(0))
    size_cols = {
        "n_chars": length(text).cast("long"),
        "n_removed_chars": n_removed.cast("long"),
    }
    result_cols = ("text", "n_chars", "spans", "n_removed_chars", "n_repeated_chars")
    return with_results(
        docs, rows.withColumns({"text": text, **size_cols}), *result_cols
    )


def gear_hashes(text: str) -> np.ndarray:
    """Compute the 32-bit ``hash = (hash << GEAR_SHIFT) + GEAR[character]`` after each character.

    A character is shifted out after `GEAR_CHARS` steps, so the computation can be vectorised by
    doubling the summed width on each pass.
    """
    hashes = GEAR_TABLE[code_points(text) & 0xFF]
    width = 1
    while width < GEAR_CHARS:
        hashes[width:] += hashes[:-width] << (GEAR_SHIFT * width)
        width *= 2
    return hashes


def chunk_boundaries(text: str, max_chunk: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the text length."""
    hashes = gear_hashes(text)
    rolling_min = hashes.astype(np.uint64) << 32 | np.arange(len(text), dtype=np.uint64)
    width = 1
    while width < max_chunk:
        step = min(width, max_chunk - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    minimisers = np.append(
        rolling_min[:1], rolling_min[1:][rolling_min[1:] != rolling_min[:-1]]
    )
    boundaries = (minimisers & 0xFFFFFFFF).astype(np.int32) + 1
    return np.concatenate(
        [[0], boundaries[boundaries < len(text)], [len(text)]], dtype=np.int32
    )


def _normalise_whitespace(text: str) -> str:
    """Put exactly one space after each word. Chunk and window offsets refer to this form."""
    return " ".join([*text.split(), ""])


def _hash_spans(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(
        memoryview(chars).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, substrings)), np.int64)


def _word_starts(chars: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(chars == ord(" ")) + 1])


def _chunk_text(text: str, limits: _Limits) -> tuple:
    """Split a text into chunks and hash each one.

    Each digest includes the preceding characters that determined the chunk's start boundary.
    Otherwise, very short chunks would match by chance.
    """
    normalised = _normalise_whitespace(text)
    boundaries = (
        chunk_boundaries(normalised, limits.max_chunk)
        if normalised
        else np.zeros(1, np.int32)
    )
    chars = code_points(normalised)
    digests = _hash_spans(
        chars, np.maximum(boundaries[:-1] - GEAR_CHARS, 0), boundaries[1:]
    )
    # A short repeating pattern yields consecutive identical chunks. Merge later ones into the second.
    same_as_previous = digests[1:] == digests[:-1]
    keep_mask = np.ones(len(boundaries), bool)
    keep_mask[2:-1] = ~(same_as_previous[1:] & same_as_previous[:-1])
    word_starts = _word_starts(chars)
    last_word_starts = word_starts[limits.min_words - 1 :]
    shortest_window = (last_word_starts - word_starts[: len(last_word_starts)]).min(
        initial=limits.min_chars
    )
    return (
        digests[keep_mask[:-1]],
        boundaries[keep_mask],
        len(normalised),
        shortest_window,
    )


def _collect_matches_by_document(chunked: DataFrame, limits: _Limits) -> DataFrame:
    """Collect ``marks`` for each document that may contain a repeated passage.

    The marks encode the document's shared chunks, open chunks and runs, plus any of its spans that
    are the source of a run.
    """
    chunks = chunked.select(
        "*", posexplode("digests").alias("number", "digest")
    ).selectExpr(
        "digest", *DOC_KEY, "edges[number] AS start", "edges[number + 1] AS end"
    )
    duplicate_digests = chunks.groupBy("digest").count().where("count > 1")
    shared_chunks = stored(
        join_skewed_totals(chunks, duplicate_digests, "digest", "left_semi"),
        "shared-chunks",
    )
    runs = stored(
        _find_duplicate_runs(shared_chunks, chunked.drop("digests", "edges"), limits),
        "runs",
    )
    open_digests = runs.selectExpr(
        "explode(open_digests) AS digest", f"{_OPEN} AS kind"
    ).distinct()
    long_runs = runs.where("source IS NOT NULL AND end - start >= shortest_window")
    origin_exprs = (
        *(f"source.{name}" for name in DOC_KEY),
        "start + source.shift",
        "end + source.shift",
    )
    # A window this short may not contain a complete chunk, so always compare its document.
    short_window_docs = chunked.where(
        col("shortest_window") <= limits.head + limits.max_chunk
    )
    mark_expr = f"shiftleft(shiftleft(bigint(kind), {_POSITION_BITS}) | start, {_POSITION_BITS}) | end"
    return (
        join_skewed_totals(shared_chunks, open_digests, "digest", "left")
        .selectExpr(*DOC_KEY, "start", "end", f"coalesce(kind, {_SHARED}) AS kind")
        .union(long_runs.selectExpr(*DOC_KEY, "start", "end", str(_RUN)))
        .union(long_runs.selectExpr(*origin_exprs, str(_ORIGIN)).distinct())
        .union(short_window_docs.selectExpr(*DOC_KEY, "0", "0", str(_OPEN)))
        .groupBy(*DOC_KEY)
        .agg(collect_set(expr(mark_expr)).alias("marks"), F.max("kind").alias("kind"))
        .where(col("kind") > _SHARED)
        .drop("kind")
    )


def _find_duplicate_runs(
    shared_chunks: DataFrame, doc_sizes: DataFrame, limits: _Limits
) -> DataFrame:
    """Find runs that may belong to a repeated passage, with their ``source`` and ``open_digests``.

    A chunk merged from consecutive identical chunks has no single source and is always open.
    """
    location = struct(*DOC_KEY, "start", "end")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    first_occurrences = shared_chunks.groupBy("digest").agg(
        F.min(location).alias("origin")
    )
    source = expr(
        "struct(origin.doc_rank, origin.text_hash, origin.start - start AS shift)"
    )
    duplicates = (
        join_skewed_totals(shared_chunks, first_occurrences, "digest")
        .where(col("origin") < location)
        .withColumn(
            "source", when(expr("origin.end - origin.start = end - start"), source)
        )
        .drop("origin")
        .distinct()
    )
    is_adjacent = lag("end").over(doc_window).eqNullSafe(col("start"))
    same_source = (lag("source").over(doc_window) == col("source")).eqNullSafe(True)
    n_duplicate_chars = F.sum(expr("end - start")).over(
        Window.partitionBy(*DOC_KEY, "stretch")
    )
    is_open = f"""source IS NULL
        OR (start > 0 AND chunk.start < start + {limits.head})
        OR (end < size AND chunk.end > end - {limits.max_chunk})"""
    return (
        duplicates.withColumns(
            {"stretch": ~is_adjacent, "run": ~(is_adjacent & same_source)}
        )
        .withColumns(
            {name: running_count(col(name), doc_window) for name in ("stretch", "run")}
        )
        .groupBy(*DOC_KEY, "stretch", "run", "source")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_list(struct("start", "end", "digest")).alias("chunks"),
        )
        .withColumn("reach", n_duplicate_chars + limits.head + limits.max_chunk)
        .join(doc_sizes, DOC_KEY)
        .where("reach >= shortest_window")
        .withColumn("open_digests", expr(f"filter(chunks, chunk -> {is_open}).digest"))
        .select(*DOC_KEY, "start", "end", "source", "shortest_window", "open_digests")
    )


def _searchsorted_dense(values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute ``values.searchsorted(queries)`` with a lookup table, for dense ascending values."""
    widths = np.diff(values, prepend=-1, append=values[-1] + 1)
    return (
        np.arange(len(widths), dtype=np.int32).repeat(widths).take(queries, mode="clip")
    )


def _boundary_windows(chars: np.ndarray, limits: _Limits) -> np.ndarray:
    """Return the shortest passages that start or end at each boundary, as sorted starts and ends."""
    boundaries = word_starts = _word_starts(chars)
    n_words = np.arange(1, len(word_starts) + 1)
    candidates = np.flatnonzero(chars >= _SCRIPT_EDGES[0])
    if len(
        unspaced := candidates[
            _SCRIPT_EDGES.searchsorted(chars[candidates], "right") % 2 == 1
        ]
    ):
        char_boundaries = np.concatenate([unspaced, unspaced + 1])
        boundaries = np.union1d(
            word_starts, char_boundaries[chars[char_boundaries] != ord(" ")]
        )
        n_words = _searchsorted_dense(word_starts, boundaries + 1)

    end_indices = np.minimum(
        _searchsorted_dense(n_words, n_words + limits.min_words),
        _searchsorted_dense(boundaries, boundaries + limits.min_chars),
    )
    end_indices = end_indices[end_indices < len(boundaries)]
    # End boundaries skipped by the next start's window are paired with the current start.
    n_ends = np.maximum(np.diff(end_indices, append=len(boundaries)), 1)
    return np.stack(
        [
            boundaries[: len(end_indices)].repeat(n_ends),
            boundaries[concat_ranges(end_indices, n_ends)],
        ]
    )


def _max_span_end(spans: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the maximum end of the spans starting at or before each of the ascending positions."""
    starts, ends = spans[:, np.argsort(spans[0])]
    n_positions = np.diff(
        positions.searchsorted(starts), prepend=0, append=len(positions)
    )
    return np.append(0, np.maximum.accumulate(ends)).repeat(n_positions)


def _filter_contained_windows(windows: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Keep the windows that are fully contained in a single span."""
    return windows.compress(windows[1] <= _max_span_end(spans, windows[0]), axis=1)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort the spans and merge any that are adjacent or overlapping."""
    starts, ends = np.sort(spans)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return np.stack([starts[has_gap[:-1]], ends[has_gap[1:]]])


def _select_candidate_windows(
    windows: np.ndarray,
    shared_spans: np.ndarray,
    open_spans: np.ndarray,
    limits: _Limits,
) -> np.ndarray:
    """Select windows that overlap an open chunk and whose core is fully covered by shared chunks.

    The core is the part of a window that is chunked identically in every copy. Windows too short
    to have a core cannot be ruled out and are always selected.
    """
    starts, ends = windows
    core_starts = starts + limits.head
    core_ends = ends - limits.max_chunk
    is_shared = core_ends <= _max_span_end(_merge_spans(shared_spans), core_starts)
    is_open = starts < _max_span_end(open_spans, ends - 1)
    return windows.compress((core_ends <= core_starts) | (is_shared & is_open), axis=1)


def _locate_passages(
    batches: Iterator[pa.RecordBatch], limits: _Limits
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in split_by_bytes(batch, "text", _BYTES_PER_BATCH):
            yield _locate_batch_passages(rows, limits)


def _locate_batch_passages(rows: pa.RecordBatch, limits: _Limits) -> pa.RecordBatch:
    """Find each text's passages within runs, passages within runs or origins, and candidate windows.

    All three are encoded with `_serialize_spans` and followed by the window digests. Most texts are
    too short to amortise NumPy's per-call overhead, so they are concatenated, and windows that
    cross a text boundary are ignored.
    """
    texts = [
        _normalise_whitespace(text)
        for text in rows["text"].to_numpy(zero_copy_only=False)
    ]
    chars = code_points("".join(texts))
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    marks = rows["marks"].flatten().to_numpy()
    kinds = marks >> 2 * _POSITION_BITS & 3
    spans = marks >> [[_POSITION_BITS], [0]] & (1 << _POSITION_BITS) - 1
    spans += text_offsets[:-1].repeat(rows["marks"].value_lengths().to_numpy())
    windows = _filter_contained_windows(
        _boundary_windows(chars, limits),
        np.stack([text_offsets[:-1], text_offsets[1:]]),
    )
    candidates = _select_candidate_windows(
        windows, spans[:, kinds <= _OPEN], spans[:, kinds == _OPEN], limits
    )

    def find_passages_within(matched_spans: np.ndarray) -> list[bytes]:
        spans_by_text = _split_spans_by_text(
            _filter_contained_windows(windows, matched_spans), text_offsets
        )
        return [
            _serialize_spans(_merge_spans(text_spans)) if text_spans.size else b""
            for text_spans in spans_by_text
        ]

    return pa.record_batch(
        {
            **{name: rows[name] for name in DOC_KEY},
            "removed": find_passages_within(spans[:, kinds == _RUN]),
            "repeated": find_passages_within(spans[:, kinds >= _RUN]),
            "windows": [
                _serialize_spans(text_spans)
                for text_spans in _split_spans_by_text(candidates, text_offsets)
            ],
            "digests": pa.ListArray.from_arrays(
                candidates[0].searchsorted(text_offsets),
                _hash_spans(chars, *candidates),
            ),
        }
    )


def _split_spans_by_text(
    spans: np.ndarray, text_offsets: np.ndarray
) -> list[np.ndarray]:
    """Split sorted spans over concatenated texts into per-text spans with relative offsets."""
    split_indices = spans[0].searchsorted(text_offsets)
    relative_spans = spans - text_offsets[:-1].repeat(np.diff(split_indices))
    return [
        relative_spans[:, start:end] for start, end in pairwise(split_indices.tolist())
    ]


def _serialize_spans(spans: np.ndarray) -> bytes:
    return spans.astype(np.int32).tobytes()


def _deserialize_spans(spans: bytes) -> np.ndarray:
    return np.frombuffer(spans, np.int32).reshape(2, -1)


def _first_windows_by_document(windows: DataFrame) -> DataFrame:
    """Collect each document's first-occurrence windows, encoded as ``2 * index + is_unique``.

    All its other windows are duplicates, which avoids joining a frequent passage back to each of
    its occurrences.
    """
    location = struct(*DOC_KEY, "number")
    return (
        windows.select(*DOC_KEY, posexplode("digests").alias("number", "digest"))
        .groupBy("digest")
        .agg(
            F.min(location).alias("place"),
            (F.min(location) == F.max(location)).alias("single"),
        )
        .selectExpr("place.*", "int(single) AS single")
        .selectExpr(*DOC_KEY, "2 * number + single AS first")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_list("first").alias("firsts"))
    )


def _extend_passages(
    removed: bytes, repeated: bytes, windows: bytes, firsts: list | None
) -> tuple:
    """Extend ``removed`` with windows seen earlier, and ``repeated`` with all non-unique windows."""
    first_indices, is_unique = np.divmod(np.array(firsts or [], int), 2)
    if is_unique.sum() == _deserialize_spans(windows).shape[1]:
        return removed, repeated
    return tuple(
        _serialize_spans(
            _merge_spans(
                np.hstack(
                    [
                        _deserialize_spans(spans),
                        np.delete(_deserialize_spans(windows), excluded, axis=1),
                    ]
                )
            )
        )
        for spans, excluded in (
            (removed, first_indices),
            (repeated, first_indices[is_unique == 1]),
        )
    )


def _cut(text: str | None, removed: bytes | None, repeated: bytes | None) -> tuple:
    """Return the remaining text (None if unchanged), removed spans and repeated character count."""
    if text is None:
        return None, [], 0
    in_word = ~_IS_SPACE.take(code_points(text), mode="clip")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    normalised_starts = lengths_to_offsets(ends - starts + 1)
    shifts = np.append(starts, len(text)) - normalised_starts

    def to_original_offsets(spans: bytes) -> list[tuple[int, int]]:
        offsets = _deserialize_spans(spans)
        shifted = offsets + shifts[normalised_starts.searchsorted(offsets, "right") - 1]
        return list(zip(*np.where(offsets > 0, shifted, 0).tolist()))

    spans = to_original_offsets(removed)
    n_repeated = sum(end - start for start, end in to_original_offsets(repeated))
    return remove_spans(text, spans) if spans else None, spans, n_repeated
