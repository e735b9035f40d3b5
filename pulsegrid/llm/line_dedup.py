"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within *k* edits only if deleting at most *k* characters from each makes them equal
(Mor and Fraenkel, 1982; Bocek et al., 2007). Each line emits its hashed deletion variants as join
keys, and the resulting candidate pairs are verified by edit distance.

Even a single deletion produces one variant per character, so two lossless pruning steps run first:
exact duplicates are reduced to their first occurrence, and a line is expanded only if it shares a
segment with another line, which any pair within the edit threshold must do.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pulsegrid.llm.documents import (
    DOC_KEY,
    WORD_CHARACTER,
    evaluate_once,
    code_points,
    rowwise_arrow_udf,
    join_skewed_totals,
    spread,
    stored,
    with_results,
    to_working_rows,
)

_LINE_KEY = [*DOC_KEY, "line_no"]
_HASH_BASE = 0x9E3779B97F4A7C15
_VARIANTS_PER_BATCH = 1 << 17


def dedupe_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line.

    Lines are ordered by document, then line number, and an earlier line counts even if it is itself
    removed. The threshold applies to lines of any length, but blank lines are always kept. The cost
    per line grows with its length to the power of ``max_edits``.

    Returns the deduplicated ``text`` and its ``n_chars``, the original non-blank line count
    ``n_lines``, the zero-based indices ``removed_lines``, and ``n_removed_chars``. Null texts have
    no lines and remain null.
    See `pulsegrid.llm.documents` for ids, ties, duplicate rows, other columns and empty input.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    rows = to_working_rows(docs)
    distinct_lines = stored(_first_occurrences(rows, max_edits), "first-lines")
    candidate_lines = stored(
        _lines_with_shared_segment(rows, distinct_lines), "suspect-lines"
    )
    pairs = stored(_find_candidate_pairs(candidate_lines, max_edits), "candidate-lines")
    near_duplicates = stored(
        _verify_candidates(pairs, candidate_lines, max_edits), "near-lines"
    )
    retained = (
        distinct_lines.join(near_duplicates, _LINE_KEY, "left_anti")
        .groupBy(*DOC_KEY)
        .agg(collect_list("line_no").alias("staying"))
    )
    rebuilt = rows.join(retained, DOC_KEY, "left").select(
        "*", spread(evaluate_once(_lines(), _rebuild_text))
    )
    text = when(col("text").isNotNull(), col("remaining"))
    n_removed = coalesce(F.length("text") - F.length(text), lit(0))
    size_cols = {
        "n_chars": F.length(text).cast("long"),
        "n_removed_chars": n_removed.cast("long"),
    }
    rebuilt = rebuilt.withColumns({"text": text, **size_cols})
    return with_results(docs, rebuilt, "text", *size_cols, "n_lines", "removed_lines")


def original_texts(deduped: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the ``originals`` that ``deduped`` was derived from.

    An original matches a row if it has the same id and contains all of the row's lines. Blank rows
    and rows with a null or duplicate id have no match.
    """
    line_hashes = transform(_lines(), lambda line: xxhash64(line))
    deduped_hashes = (
        deduped.groupBy("doc_id")
        .agg(count("*"), first(when(col("text").rlike(WORD_CHARACTER), line_hashes)))
        .toDF("doc_id", "n_rows", "lines")
        .where("n_rows = 1")
    )
    matched = originals.select("doc_id", "text").join(deduped_hashes, "doc_id")
    return matched.where(F.size(array_except("lines", line_hashes)) == 0).select(
        "doc_id", "text"
    )


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _first_occurrences(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return the key of each distinct line's first occurrence, with its hashed ``segments``."""
    line = col("line")
    segments = evaluate_once(
        F.length(line), lambda length: _segment_hashes(line, length, max_edits)
    )
    return (
        rows.select(*DOC_KEY, posexplode(_lines()).alias("line_no", "line"))
        .where(line.rlike(WORD_CHARACTER))
        .select(
            unhex(md5(line)).alias("digest"),
            struct(*_LINE_KEY, segments.alias("segments")).alias("copy"),
        )
        .groupBy("digest")
        .agg(F.min("copy").alias("copy"))
        .select("copy.*")
    )


def _segment_hashes(line: Column, length: Column, max_edits: int) -> Column:
    """Compute blocking keys such that lines within ``max_edits`` edits share at least one.

    By the pigeonhole principle, one of ``max_edits + 1`` segments is unchanged: the prefix, the
    suffix, or a possibly shifted inner segment. The shorter line of a pair determines the segment
    width, so each line emits hashes for every possible width.
    """

    def hash_segments(width: Column) -> Column:
        shifts = range(-max_edits, max_edits + 1)
        inner = [
            (part, width * part + shift)
            for part in range(1, max_edits)
            for shift in shifts
        ]
        starts = [(0, lit(0)), *inner, (max_edits, length - width)]
        return array(
            *(
                xxhash64(lit(part), line.substr(start + 1, width))
                for part, start in starts
            )
        )

    shorter_lengths = sequence(greatest(length - max_edits, lit(0)), length)
    widths = transform(
        shorter_lengths, lambda n: floor(n / (max_edits + 1)).cast("int")
    )
    return array_distinct(flatten(transform(array_distinct(widths), hash_segments)))


def _lines_with_shared_segment(rows: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the key (``place``) and text of each distinct line that may have a near-duplicate."""
    segments = distinct_lines.select(*_LINE_KEY, explode("segments").alias("segment"))
    shared_segments = segments.groupBy("segment").count().where("count > 1")
    candidates = join_skewed_totals(segments, shared_segments, "segment", "left_semi")
    candidates = candidates.groupBy(*DOC_KEY).agg(
        collect_set("line_no").alias("wanted")
    )

    def select_candidate_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda n: struct(n.alias("line_no"), lines[n].alias("line"))
        )

    return (
        rows.join(candidates, DOC_KEY)
        .select(*DOC_KEY, inline(evaluate_once(_lines(), select_candidate_lines)))
        .distinct()
        .select(struct(*_LINE_KEY).alias("place"), "line")
    )


def _find_candidate_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return key pairs (``place``, ``earlier``) for lines that share a deletion variant.

    A deletion from both lines at the same gap of a variant counts as one substitution; any other
    deletion is a separate edit. Within each group of equal variant and substituted gaps, a line is
    paired only with the earliest line whose other deletions fit the edit budget. This avoids
    generating all pairs in a group.
    """
    gap_cols = [f"gap_{i}" for i in range(max_edits)]
    names = [*_LINE_KEY, "variant", *gap_cols]
    variants = lines.mapInArrow(
        partial(_emit_variants, names=names, max_edits=max_edits),
        ", ".join(f"{name} long" for name in names),
    )

    def drop_padding(cols: tuple[str, ...]) -> Column:
        return array_remove(array(*cols).cast("array<long>"), -1)

    # Lines are distinct, so line length and alphabet size bound the size of each window partition.
    variant_window = Window.partitionBy("variant")
    key_hash = xxhash64(*_LINE_KEY)
    gap_subsets = [
        drop_padding(cols)
        for size in range(max_edits + 1)
        for cols in combinations(gap_cols, size)
    ]
    shared_variants = (
        variants.withColumn(
            "is_shared",
            F.min(key_hash).over(variant_window) < F.max(key_hash).over(variant_window),
        )
        .where("is_shared")
        .select(
            struct(*DOC_KEY, col("line_no").cast("int").alias("line_no")).alias(
                "place"
            ),
            "variant",
            F.size(gap_subsets[-1]).alias("n_deleted"),
            explode(array_distinct(array(*gap_subsets))).alias("substituted"),
        )
    )
    match_window = Window.partitionBy("variant", "substituted")
    earliest_keys = [
        F.min(when(col("n_deleted") <= max_deleted, col("place"))).over(match_window)
        for max_deleted in range(max_edits + 1)
    ]
    edit_budget = max_edits - col("n_deleted") + F.size("substituted")
    pairs = shared_variants.select(
        "place", array(*earliest_keys)[edit_budget].alias("earlier")
    )
    return pairs.where("earlier < place")


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the later line's key for each candidate pair that is within ``max_edits`` edits."""
    earlier_lines = lines.toDF("earlier", "earlier_line")
    pairs = candidates.distinct().join(lines, "place").join(earlier_lines, "earlier")
    is_near_duplicate = rowwise_arrow_udf(
        partial(_within_edit_distance, edits=max_edits), "boolean"
    )
    return pairs.where(is_near_duplicate("line", "earlier_line")).select("place.*")


def _emit_variants(
    batches: Iterator[pa.RecordBatch], names: list[str], max_edits: int
) -> Iterator:
    buffer, n_buffered = [], 0
    for batch in batches:
        for line_key, line in zip(*batch.columns):
            for variants in _deletion_variants(
                line_key.as_py().values(), line.as_py(), max_edits
            ):
                buffer.append(variants)
                n_buffered += variants.shape[1]
                if n_buffered >= _VARIANTS_PER_BATCH:
                    yield pa.record_batch(list(np.hstack(buffer)), names)
                    buffer, n_buffered = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), names)


def _deletion_variants(
    line_key: Collection[int], line: str, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield variants in columnar form: line key, polynomial hash and gaps (padded with -1)."""
    characters = code_points(line).astype(np.uint64) + 1
    powers = np.full(len(line), _HASH_BASE, np.uint64).cumprod()

    def build_columns(hashes: np.ndarray, *gaps: int | np.ndarray) -> np.ndarray:
        table = np.full((len(line_key) + 1 + max_edits, len(hashes)), -1)
        for row, values in zip(table, (*line_key, hashes.view(np.int64), *gaps)):
            row[:] = values
        return table

    yield build_columns((characters * powers).sum(keepdims=True))
    for n_deleted in range(min(max_edits, len(line))):
        for deleted_idx in combinations(range(len(line)), n_deleted):
            remaining = (
                np.delete(characters, deleted_idx) if deleted_idx else characters
            )
            gaps = [position - i for i, position in enumerate(deleted_idx)]
            # Hash incrementally: advancing the last deletion changes one character of the variant.
            weights = powers[: len(remaining) - 1]
            initial_hash = (remaining[1:] * weights).sum(keepdims=True)
            hashes = np.concatenate(
                [initial_hash, (remaining[:-1] - remaining[1:]) * weights]
            ).cumsum()
            start = max(gaps, default=0)
            yield build_columns(hashes[start:], *gaps, np.arange(start, len(remaining)))


def _within_edit_distance(left: str, right: str, edits: int) -> bool:
    """Check if the Levenshtein distance is at most ``edits``, in time linear in string length."""
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    if not (left and right and edits):
        return max(len(left), len(right)) <= edits
    suffix_pairs = ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))
    return any(_within_edit_distance(*pair, edits - 1) for pair in suffix_pairs)


def _rebuild_text(lines: Column) -> Column:
    """Rebuild a document from its blank lines and the line indices in the ``staying`` column."""
    indices = sequence(lit(0), F.size(lines) - 1)

    def build_result(non_blank_indices: Column) -> Column:
        removed = array_except(non_blank_indices, coalesce("staying", array()))
        remaining = transform(array_except(indices, removed), lambda i: lines[i])
        return struct(
            array_join(remaining, "\n").alias("remaining"),
            F.size(non_blank_indices).cast("long").alias("n_lines"),
            removed.alias("removed_lines"),
        )

    return evaluate_once(
        F.filter(indices, lambda i: lines[i].rlike(WORD_CHARACTER)), build_result
    )
