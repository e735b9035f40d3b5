"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact tiled comparison.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, as
is the sum of the absolute popcount differences across bit fields. Fingerprints with the same
per-field popcounts are therefore grouped into a *cell*, cells are split into tiles of bounded size,
and each tile is compared only with tiles from cells within the radius. Larger corpora use more
fields, which prunes a larger share of the tile pairs. The matches do not depend on the number of
fields.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pulsegrid.llm.documents import (
    DOC_KEY,
    rowwise_arrow_udf,
    input_column_aliases,
    join_skewed_totals,
    stored,
    text_bytes,
    with_results,
    to_working_rows,
)
from pulsegrid.operators.graph import connected_components

_BITS = 64
_HASH_SEED = 42
_MAX_FIELDS = 10
# Tiles of one cell assigned to each task. The largest cell is expected to fit within this limit.
_TILES_PER_TASK = 4
_COMPARISONS_PER_BATCH = 1 << 16
_EDGES_PER_BATCH = 1 << 19


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Two documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and
    texts with no words have fingerprint zero and are matched like any other. Duplicate rows each
    count towards ``group_size``. Other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, radius, tile_size).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
        col("earliest.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 4096
) -> DataFrame:
    """Keep the earliest row of each group from `near_duplicate_groups`, with the input columns.

    Exactly one row is kept per group, even if that row is duplicated or has a null id.
    """
    grouped = _assign_groups(docs, shingle_words, radius, tile_size)
    earliest_keys = grouped.select(
        *(col("earliest")[name].alias(name) for name in DOC_KEY)
    ).distinct()
    row_hash = xxhash64(
        *(col(name).cast("string") for name in input_column_aliases(docs))
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(row_hash))
    rows = to_working_rows(docs).withColumn("copy", row_number).where("copy = 1")
    return with_results(docs, rows.join(earliest_keys, DOC_KEY, "left_semi"))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that preserve match connectivity.

    Each task reduces its edges to a spanning forest, so a large cluster of near duplicates never
    emits all of its pairs.
    """
    pairs = tile_pairs(fingerprints, radius, tile_size)
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "node long, root long"
    )


def tile_pairs(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return candidate tile pairs as ``visitors`` and ``members``, splitting skewed cells."""
    widths = _field_widths(fingerprints.count(), tile_size)
    base = max(widths) + radius + 1
    with_cells = fingerprints.select("fingerprint", _cell(widths, base).alias("cell"))
    n_tiles = ceil(approx_count_distinct("fingerprint", 0.1) / tile_size)
    tiles = stored(
        join_skewed_totals(
            with_cells, with_cells.groupBy("cell").agg(n_tiles.alias("n_tiles")), "cell"
        )
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("n_tiles")).alias("tile"))
        .agg(collect_set("fingerprint").alias("members")),
        "tiles",
    )
    cell_offset = explode(
        lit(_neighbour_cell_offsets(len(widths), base, radius))
    ).alias("step")
    right_tiles = tiles.withColumn("part", expr(f"tile DIV {_TILES_PER_TASK}"))
    destinations = (
        right_tiles.select("cell", "part")
        .distinct()
        .select("*", cell_offset)
        .groupBy((col("cell") - col("step")).alias("home"))
        .agg(collect_list(struct("cell", "part")).alias("destinations"))
    )
    left_tiles = tiles.toDF("home", "own_tile", "visitors")
    replicated = join_skewed_totals(left_tiles, destinations, "home")
    replicated = replicated.select(*left_tiles.columns, inline("destinations"))
    pairs = replicated.join(right_tiles, ["cell", "part"]).where(
        "cell != home OR tile >= own_tile"
    )
    return pairs.select("visitors", "members")


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's size and earliest document."""
    fingerprint_udf = rowwise_arrow_udf(
        partial(_fingerprint, shingle_words=shingle_words), "long"
    )
    rows = to_working_rows(docs).select(
        *DOC_KEY, "doc_id", fingerprint_udf(text_bytes()).alias("fingerprint")
    )
    rows = stored(rows, "fingerprints")
    roots = _find_components(link_fingerprints(rows, radius, tile_size)).toDF(
        "fingerprint", "root"
    )
    with_roots = rows.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    current_doc = struct(*DOC_KEY, "doc_id")
    groups = with_roots.groupBy("root").agg(
        F.min(current_doc).alias("earliest"), count("*").alias("size")
    )
    return join_skewed_totals(
        with_roots, groups.where("size > 1"), "root", "left"
    ).withColumns(
        {
            "earliest": coalesce("earliest", current_doc),
            "group_size": coalesce("size", lit(1)),
        }
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, compressing paths per edge block first to save iterations."""
    edges = stored(edges, "close-fingerprints")
    blocks = edges.coalesce(max(math.ceil(edges.count() / _EDGES_PER_BATCH), 1))
    return connected_components(blocks.mapInArrow(_compress_paths, edges.schema))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _field_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return widths for the fewest bit fields at which the largest cell should fit in one task."""
    for n_fields in range(1, _MAX_FIELDS + 1):
        widths = [(_BITS + field) // n_fields for field in range(n_fields)]
        max_cell_fraction = math.prod(
            math.comb(width, width // 2) / 2**width for width in widths
        )
        if n_fingerprints * max_cell_fraction <= _TILES_PER_TASK * tile_size:
            break
    return widths


def _cell(widths: list[int], base: int) -> Column:
    """Encode the per-field popcounts as the digits of a cell id in the given base."""
    cell, bit_offset = lit(0).cast("long"), 0
    for width in widths:
        field = shiftrightunsigned(shiftleft("fingerprint", bit_offset), _BITS - width)
        cell = cell * base + bit_count(field)
        bit_offset = bit_offset + width
    return cell


def _neighbour_cell_offsets(n_fields: int, base: int, radius: int) -> list[int]:
    """Return the offsets from a cell to itself and each higher-numbered cell within the radius."""
    unit_steps = [sign * base**field for field in range(n_fields) for sign in (1, -1)]
    offsets = {0}
    for _ in range(radius):
        offsets |= {offset + step for offset in offsets for step in unit_steps}
    return sorted(offset for offset in offsets if offset >= 0)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    return _spanning_forests(
        edges
        for batch in batches
        for left, right in zip(*batch.columns)
        for edges in _find_pairs_within_radius(
            left.values.to_numpy(), right.values.to_numpy(), radius
        )
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _spanning_forests(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        left_batch = left[start : start + batch_size]
        distances = np.bitwise_count((left_batch[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            yield np.stack([left_batch[rows], right[columns]])


def _spanning_forests(edge_batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Buffer edges into blocks that fit in task memory and yield a `_spanning_forest` for each."""
    block, n_edges = [], 0
    for edges in edge_batches:
        block.append(edges)
        n_edges += edges.shape[1]
        if n_edges >= _EDGES_PER_BATCH:
            yield _spanning_forest(np.hstack(block))
            block, n_edges = [], 0
    if block:
        yield _spanning_forest(np.hstack(block))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})
