"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

Suffixes that share a ``min_bytes`` prefix are adjacent in a suffix array. A corpus-wide array does
not fit on one machine, so suffixes are partitioned by *anchor*: a substring of that prefix,
selected by its minimizer (Roberts et al., 2004). Equal prefixes have equal anchors. Long runs of
consecutive suffixes also share an anchor, and are shuffled together as one text *segment*.

1. Runs with a unique anchor have nothing to match, so their text is excluded from the comparison.
2. Identical segments are deduplicated and counted in ``copies``. Skewed anchors that still have too
   many segments, such as those at the edge of a common passage, are replaced by longer anchors.
3. Tasks sort the segments' suffixes block by block with `suffix_array.SuffixSorter`.

Each step reports the suffixes it finds to be unique, and all others are duplicates. A unique suffix
has exactly one location, which avoids joining on hot keys shared by many documents.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from pulsegrid.llm.documents import (
    DOC_KEY,
    evaluate_once,
    spread,
    stored,
    text_bytes,
    with_results,
    to_working_rows,
)
from pulsegrid.llm.packed import (
    PackedTexts,
    binary_array,
    split_by_bytes,
    pack,
    concat_ranges,
)
from pulsegrid.llm.suffix_array import MAX_TEXT_BYTES, SuffixSorter, sliding_byte_view
from pulsegrid.session import shuffle_partitions

_RANGE_SCHEMA = "doc_rank long, text_hash long, start int, end int"
_SEGMENT_SCHEMA = (
    "doc_rank long, text_hash long, start int, copies long, anchor long, data binary"
)
_MAX_TEXT_OFFSET = 2**31 - 1

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_BATCH_BYTES = 1 << 17
_SEGMENTS_PER_BATCH = 1 << 14
_ANCHORS_PER_BLOCK = 8
_SLACK_DIVISOR = 6


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Each task sorts about ``block_bytes`` at a time; this setting does not
    affect the result.

    Returns ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, ``n_removed``, and
    ``kept_bytes``, which is binary because a span may end mid-character. Null text is treated as
    empty. Each row counts as a separate occurrence, so duplicate rows match each other. See
    `pulsegrid.llm.documents` for the handling of null ids, long texts, other columns and empty
    tables.
    """
    if not _WORD_BYTES <= min_bytes <= block_bytes <= MAX_TEXT_BYTES // 4:
        raise ValueError(
            f"Need {_WORD_BYTES} <= min_bytes <= block_bytes <= {MAX_TEXT_BYTES // 4}"
        )
    slack = min(3 * min_bytes // 4, min_bytes - _WORD_BYTES)
    rows = to_working_rows(docs)
    unique_runs = stored(
        _merge_ranges_by_document(
            _find_unique_anchor_runs(rows, min_bytes, slack), "lone"
        ),
        "lone",
    )
    rows = rows.join(unique_runs, DOC_KEY, "left")
    segments = _pieces(
        _extract_candidate_spans(rows, min_bytes), min_bytes, slack, block_bytes
    )
    find_unique = partial(
        _find_unique_suffixes, min_bytes=min_bytes, block_bytes=block_bytes
    )
    unique_ranges = (
        segments.repartition(shuffle_partitions(docs.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_unique, _RANGE_SCHEMA)
    )
    rows = rows.join(
        stored(_merge_ranges_by_document(unique_ranges, "unique"), "unique"),
        DOC_KEY,
        "left",
    )
    rows = rows.select(
        "*", spread(evaluate_once(text_bytes(), lambda data: _cut(data, min_bytes)))
    )
    return with_results(docs, rows, "n_bytes", "spans", "n_removed", "kept_bytes")


def _complement_spans(spans: Column, limit: Column) -> Column:
    """Return the gaps in ``spans`` within ``[0, limit)``. Starts and ends must be ascending."""

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def find_gaps(covered: Column) -> Column:
        ends = array_prepend(covered["end"], 0)
        starts = array_append(covered["start"], limit)
        return F.filter(
            zip_with(ends, starts, make_span), lambda gap: gap["start"] < gap["end"]
        )

    return evaluate_once(spans, find_gaps)


def _merge_ranges_by_document(found: DataFrame, name: str) -> DataFrame:
    """Collect each document's ranges into a sorted array, merging adjacent ranges."""
    sorted_ranges = sort_array(collect_list(struct("start", "end")))
    limit = lit(_MAX_TEXT_OFFSET)
    merged = _complement_spans(_complement_spans(sorted_ranges, limit), limit)
    # A document's ranges are spread across all tasks, so partial aggregation would not help.
    return found.repartition(*DOC_KEY).groupBy(*DOC_KEY).agg(merged.alias(name))


def _remaining_suffix_ranges(data: Column, min_bytes: int, *found: str) -> Column:
    """Return the ranges of suffixes of at least ``min_bytes`` not in the ``found`` columns."""
    excluded = sort_array(concat(*(coalesce(name, array()) for name in found)))
    return _complement_spans(excluded, length(data) - min_bytes + 1)


def _find_unique_anchor_runs(rows: DataFrame, min_bytes: int, slack: int) -> DataFrame:
    iter_runs = partial(_iter_anchor_runs, min_bytes=min_bytes, slack=slack)
    location_cols = [*DOC_KEY, "start", "end"]
    return (
        rows.select(*DOC_KEY, text_bytes().alias("data"))
        .mapInArrow(iter_runs, f"{_RANGE_SCHEMA}, anchor long")
        .groupBy("anchor")
        .agg(
            count("*").alias("copies"),
            *(F.max(name).alias(name) for name in location_cols),
        )
        .where("copies = 1")
        .select(*location_cols)
    )


def _extract_candidate_spans(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the text of each suffix range outside the unique-anchor runs in ``lone``."""

    def extract_spans(data: Column) -> Column:
        def extract_span(suffix_range: Column) -> Column:
            start = suffix_range["start"]
            text = substring(
                data, start + 1, suffix_range["end"] - start + min_bytes - 1
            )
            return struct(start.alias("start"), text.alias("data"))

        return transform(
            _remaining_suffix_ranges(data, min_bytes, "lone"), extract_span
        )

    copies = lit(1).cast("long").alias("copies")
    return rows.select(
        *DOC_KEY, copies, inline(evaluate_once(text_bytes(), extract_spans))
    )


def _pieces(
    stretches: DataFrame, min_bytes: int, slack: int, block_bytes: int
) -> DataFrame:
    """Split candidate spans into distinct segments, re-splitting those with skewed anchors.

    The segments cover every input suffix. With zero slack, an anchor spans all ``min_bytes`` and
    so has a single distinct segment. A segment's location is only valid when ``copies`` is 1.
    """
    balanced_parts = []
    while True:
        split = partial(_split_into_segments, min_bytes=min_bytes, slack=slack)
        location_aggs = [F.max(name).alias(name) for name in (*DOC_KEY, "start")]
        grouped = stretches.mapInArrow(split, _SEGMENT_SCHEMA).groupBy("anchor", "data")
        segments = stored(
            grouped.agg(F.sum("copies").alias("copies"), *location_aggs), "pieces"
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(length("data")).alias("n_bytes")
        )
        skewed = anchor_sizes.where(col("n_bytes") * _ANCHORS_PER_BLOCK > block_bytes)
        if not slack or (skewed := stored(skewed, "crowded-anchors")).isEmpty():
            return reduce(DataFrame.unionByName, balanced_parts, segments)
        balanced_parts.append(segments.join(skewed, "anchor", "left_anti"))
        stretches = segments.join(skewed, "anchor", "left_semi")
        slack = slack // _SLACK_DIVISOR


def _cut(data: Column, min_bytes: int) -> Column:
    """Build a text's deduplication result struct from its ``lone`` and ``unique`` suffix ranges."""
    size = length(data)

    def to_byte_span(suffix_range: Column) -> Column:
        return suffix_range.withField("end", suffix_range["end"] + min_bytes - 1)

    def extract_text(span: Column) -> Column:
        return substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    def build_result(kept_spans: Column) -> Column:
        n_kept = aggregate(
            kept_spans, lit(0), lambda acc, span: acc + (span["end"] - span["start"])
        )
        return struct(
            size.cast("long").alias("n_bytes"),
            _complement_spans(kept_spans, size).alias("spans"),
            (size - n_kept).cast("long").alias("n_removed"),
            array_join(transform(kept_spans, extract_text), "")
            .cast("binary")
            .alias("kept_bytes"),
        )

    duplicates = _remaining_suffix_ranges(data, min_bytes, "lone", "unique")
    return evaluate_once(
        _complement_spans(transform(duplicates, to_byte_span), size), build_result
    )


class _AnchorRuns(NamedTuple):
    """Runs of suffixes sharing an anchor, with their ``text`` index and packed buffer offsets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def _compute_anchor_runs(texts: PackedTexts, min_bytes: int, slack: int) -> _AnchorRuns:
    """Group consecutive suffixes into runs by minimizer and hash each run's anchor.

    An anchor starts at the word with the lowest hash within ``slack`` bytes of the suffix start,
    and is ``min_bytes - slack`` bytes long.
    """
    words = sliding_byte_view(texts.data, "<u8")
    change_points, minimizers = _find_minimizers(words, slack)
    text_starts = texts.offsets[:-1]
    suffix_limits = np.maximum(texts.offsets[1:] - min_bytes + 1, text_starts)
    boundaries = np.unique(np.concatenate([change_points, text_starts, suffix_limits]))
    text_idx = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < suffix_limits[text_idx]
    start = boundaries[:-1][is_valid]
    end = boundaries[1:][is_valid]

    anchor_starts = minimizers[change_points.searchsorted(start, "right") - 1]
    last_word_offset = min_bytes - slack - _WORD_BYTES
    anchor = np.zeros(len(start), np.uint64)
    for offset in (*range(0, last_word_offset, _WORD_BYTES), last_word_offset):
        anchor = (anchor ^ words[anchor_starts + offset]) * _HASH_MULTIPLIER
        anchor ^= anchor >> 29
    return _AnchorRuns(text_idx[is_valid], start, end, anchor.view(np.int64))


def _find_minimizers(words: np.ndarray, slack: int) -> np.ndarray:
    """Return two rows: the window starts where the minimizer changes, and its new positions."""
    chunks = [np.zeros((2, 0), np.int64)]
    previous = -1
    for offset in range(0, len(words) - slack, _BATCH_BYTES):
        hashes = (
            words[offset : offset + _BATCH_BYTES + slack] * _HASH_MULTIPLIER
            & ~_POSITION_MASK
        )
        hashes |= np.arange(offset, offset + len(hashes), dtype=np.uint64)
        minimizers = (_sliding_minimum(hashes, slack + 1) & _POSITION_MASK).view(
            np.int64
        )
        change_points = np.flatnonzero(np.diff(minimizers, prepend=previous))
        chunks.append(np.stack([offset + change_points, minimizers[change_points]]))
        previous = minimizers[-1]
    return np.hstack(chunks)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, slack: int
) -> Iterator:
    for batch in batches:
        for rows in split_by_bytes(batch, "data", _BATCH_BYTES):
            texts = pack(rows["data"])
            runs = _compute_anchor_runs(texts, min_bytes, slack)
            doc_offsets = texts.offsets[runs.text]
            ranges = _to_range_batch(
                rows, runs.text, runs.start - doc_offsets, runs.end - doc_offsets
            )
            yield ranges.append_column("anchor", pa.array(runs.anchor))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, slack: int
) -> Iterator:
    for batch in batches:
        for rows in split_by_bytes(batch, "data", _BATCH_BYTES):
            texts = pack(rows["data"])
            doc_offsets = texts.offsets[:-1] - rows["start"].to_numpy()
            runs = _compute_anchor_runs(texts, min_bytes, slack)
            for i in range(0, len(runs.text), _SEGMENTS_PER_BATCH):
                text_idx, start, end, anchor = (
                    field[i : i + _SEGMENTS_PER_BATCH] for field in runs
                )
                lengths = end - start + min_bytes - 1
                yield pa.record_batch(
                    {
                        **{name: rows[name].take(text_idx) for name in DOC_KEY},
                        "start": (start - doc_offsets[text_idx]).astype(np.int32),
                        "copies": rows["copies"].take(text_idx),
                        "anchor": anchor,
                        "data": binary_array(
                            texts.data[concat_ranges(start, lengths)], lengths
                        ),
                    }
                )


def _find_unique_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of suffixes in single-copy segments that match no suffix array neighbour."""
    for block in _iter_anchor_blocks(batches, block_bytes):
        data, offsets = pack(block["data"])
        n_suffixes = np.diff(offsets) - min_bytes + 1
        suffixes = concat_ranges(offsets[:-1], n_suffixes)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffixes] = np.repeat(block["copies"].to_numpy() == 1, n_suffixes)
        sorter = SuffixSorter(data, min_bytes)
        for bucket in sorter.buckets(suffixes):
            is_unique[bucket[sorter.has_equal_neighbour(bucket)]] = False
        boundaries = np.flatnonzero(np.diff(is_unique, prepend=False))
        start, end = boundaries[::2], boundaries[1::2]
        segment_idx = np.searchsorted(offsets, start, "right") - 1
        doc_offsets = offsets[segment_idx] - block["start"].to_numpy()[segment_idx]
        yield _to_range_batch(
            block, segment_idx, start - doc_offsets, end - doc_offsets
        )


def _iter_anchor_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor is split across blocks."""
    pending = []
    for batch in batches:
        for rows in split_by_bytes(batch, "data", block_bytes):
            rows = pa.concat_batches([*pending, rows])
            anchors = rows["anchor"].to_numpy()
            n_complete = np.searchsorted(anchors, anchors[-1])
            pending = [rows.slice(n_complete)]
            if n_complete:
                yield rows.slice(0, n_complete)
    yield from pending


def _to_range_batch(
    rows: pa.RecordBatch, row_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    keys = {name: rows[name].take(row_indices) for name in DOC_KEY}
    return pa.record_batch(
        {**keys, "start": start.astype(np.int32), "end": end.astype(np.int32)}
    )
