"""Order-dependent operations on time series of any length.

The data can be heavily skewed towards one participant, so no window here spans a whole series of
readings or minutes. Each series is split into time blocks that are processed in parallel. Block
boundaries are handled either by replicating a margin of rows into the adjacent block, or by a
second pass over one or two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    least,
    sequence,
    struct,
    when,
)

from pulsegrid.functions.frames import preceding_frame, forward_fill, cumulative_frame
from pulsegrid.functions.numeric import as_flag
from pulsegrid.functions.time import DAY_MS, bucket
from pulsegrid.operators.combine import union_by_name

Aggregations = Mapping[str, Callable[[str], Column]]


def assign_blocks(
    df: DataFrame, position_col: str, width: int, margin: int
) -> DataFrame:
    """Assign each row a ``block``, replicating rows within ``margin`` of a boundary across it.

    ``in_margin`` flags the copies. They provide context for window functions and should be dropped
    afterwards.
    """
    block_ids = sequence(
        *(bucket(f"{position_col} {sign} {margin}", width) for sign in "-+")
    )
    return df.withColumn("block", explode(block_ids)).withColumn(
        "in_margin", col("block") != bucket(position_col, width)
    )


def fill_missing_positions(
    df: DataFrame, partition_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Add a row of nulls for every integer position missing between a partition's rows.

    Positions must be unique within a partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy(position_col)
    value_cols = [
        name for name in df.columns if name not in (*partition_cols, position_col)
    ]
    is_original = col("_filled") == col(position_col)
    return (
        df.withColumn(
            "_until", coalesce(lead(position_col).over(window) - 1, position_col)
        )
        .withColumn("_filled", explode(sequence(position_col, "_until")))
        .select(
            *partition_cols,
            col("_filled").alias(position_col),
            *(when(is_original, col(name)).alias(name) for name in value_cols),
        )
    )


def compute_run_offsets(
    blocks: DataFrame, series_col: str, block_col: str
) -> DataFrame:
    """Add ``runs_before``, the offset that converts block-local run numbers to series-wide ones.

    Each block provides ``n_runs``, its number of runs of equal values, and its first and last
    values in ``opens`` and ``closes``. ``continues`` flags blocks whose first run extends the
    previous block's last run because their values are equal.
    """
    window = Window.partitionBy(series_col).orderBy(block_col)
    continues_run = col("opens").eqNullSafe(lag("closes").over(window))
    n_new_runs = col("n_runs") - as_flag(col("continues"))
    run_offset = F.sum(n_new_runs).over(cumulative_frame(window)) - col("n_runs")
    return blocks.withColumn("continues", continues_run).withColumn(
        "runs_before", run_offset
    )


def join_ranges(
    ranges: DataFrame, changes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """As-of join ``changes`` onto ``ranges``, splitting each range at every change.

    Ranges have inclusive integer bounds, ``since`` and ``until``, and must not overlap within a
    key. A change is effective from its ``since`` until the key's next change; before the first
    change, the joined values are null. Key matching is null-safe. Both sides are unioned and sorted
    together, which avoids a pairwise range join.
    """

    def nest_values(df: DataFrame, struct_col: str) -> DataFrame:
        value_cols = df.drop(*join_keys, "since").columns
        return df.select(*join_keys, "since", struct(*value_cols).alias(struct_col))

    sides = ("_range", "_change")
    window = Window.partitionBy(*join_keys).orderBy("since")
    return (
        union_by_name(map(nest_values, (ranges, changes), sides))
        .repartition(*join_keys)
        .groupBy(*join_keys, "since")
        .agg(*(any_value(side, True).alias(side) for side in sides))
        .withColumns({side: forward_fill(side, window) for side in sides})
        .withColumn("_cut", lead("since").over(window) - 1)
        .where("since <= _range.until")
        .select(*join_keys, "since", "_cut", "_range.*", "_change.*")
        .withColumn("until", least("until", "_cut"))
        .drop("_cut")
    )


def merge_spans_by_day(
    spans: DataFrame, series_col: str, max_gap_ms: int, aggs: Aggregations
) -> DataFrame:
    """Merge spans that start on the same UTC ``day`` and are at most ``max_gap_ms`` apart.

    Spans run from ``start_ms`` to ``end_ms``. ``aggs`` maps each additional column to its
    aggregate function, such as ``F.sum``.
    """
    by_day = spans.withColumn("day", bucket("start_ms", DAY_MS))
    return _merge_spans_in_partition(by_day, [series_col, "day"], max_gap_ms, aggs)


def merge_spans(
    spans: DataFrame, series_col: str, max_gap_ms: int, aggs: Aggregations
) -> DataFrame:
    """Merge the spans of a series that overlap or are at most ``max_gap_ms`` apart.

    A span may cross midnight, but must then end by the start of the next span. After the per-day
    merge, only each day's first and last spans can still grow, so only those are merged across
    the whole series.
    """
    window = Window.partitionBy(series_col, "day").orderBy("start_ms")
    is_interior = (
        lag("day").over(window).isNotNull() & lead("day").over(window).isNotNull()
    )
    daily_spans = merge_spans_by_day(spans, series_col, max_gap_ms, aggs).withColumn(
        "settled_day", when(is_interior, col("day"))
    )
    return _merge_spans_in_partition(
        daily_spans, [series_col, "settled_day"], max_gap_ms, aggs
    ).drop("settled_day")


def _merge_spans_in_partition(
    spans: DataFrame, partition_cols: Sequence[str], max_gap_ms: int, aggs: Aggregations
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("start_ms")
    gap = col("start_ms") - F.max("end_ms").over(preceding_frame(window))
    return (
        spans.withColumn("_apart", gap > max_gap_ms)
        .withColumn("_merged", count_if("_apart").over(window))
        .groupBy(*partition_cols, "_merged")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(agg_func(name).alias(name) for name, agg_func in aggs.items()),
        )
        .drop("_merged")
    )
