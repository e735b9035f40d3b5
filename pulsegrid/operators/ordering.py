"""Distributed sorting, ranking and exact quantiles, without moving a whole group to one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    desc,
    floor,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from pulsegrid.functions.frames import cumulative_frame
from pulsegrid.session import materialize

# ``monotonically_increasing_id`` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def sort_by_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls last."""
    return table.orderBy(*(asc_nulls_last(key) for key in keys))


def add_rank(
    table: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a global row number starting at 1 in the given sort order.

    Rows are range-partitioned and sorted in parallel. Only the partition sizes are collected.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    partitioned = materialize(
        table.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols),
        "ranks",
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    first_ranks = np.cumsum(
        [1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    rank = get(lit(first_ranks), "_range") + col("_place")
    return partitioned.withColumn(output_col, rank).drop(*position_cols)


def rank_by_count(table: DataFrame, count: str, key: str) -> DataFrame:
    """Add ``sort_order``, ranking from 1 by descending count with ties broken by ascending key."""
    return add_rank(table, [desc(count), key], "sort_order")


def exact_quantiles(
    table: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    ranges: Column | None = None,
) -> DataFrame:
    """Compute a linearly interpolated quantile per named probability for each group with values.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    range-partitions the values, uses the range sizes to locate the target ranks, and sorts only the
    ranges that contain them. If the values have natural buckets, such as the hour of a timestamp,
    pass the ascending bucket number as ``ranges``: the table is then scanned twice but not
    shuffled. Keys must not be null.
    """
    non_null = table.where(isnotnull(value_col))
    if ranges is None:
        partitioned = (
            non_null.groupBy(*keys, value_col)
            .count()
            .repartitionByRange(*keys, value_col)
        )
        counts = materialize(
            partitioned.withColumn("range", spark_partition_id()), "quantiles"
        )
    else:
        counts = non_null.withColumns({"range": ranges, "count": lit(1)})
    positions = {name: (col("n_values") - 1) * p for name, p in probabilities.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    def contains_rank(rank: Column) -> Column:
        return (col("n_below") <= rank) & (rank < col("n_below") + col("count"))

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        frame = cumulative_frame(Window.partitionBy(*partition_by).orderBy(order_by))
        return F.sum("count").over(frame) - col("count")

    def interpolate(position: Column) -> Column:
        lower = F.max(when(contains_rank(floor(position)), col(value_col)))
        upper = F.max(when(contains_rank(ceil(position)), col(value_col)))
        return lower + (upper - lower) * F.max(position - floor(position))

    target_ranges = (
        counts.groupBy(*keys, "range")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "n_below": count_preceding(keys, "range"),
                "n_values": F.sum("count").over(Window.partitionBy(*keys)),
            }
        )
        .where(reduce(or_, map(contains_rank, ranks)))
        .drop("count")
    )
    return (
        counts.join(materialize(target_ranges, "wanted-ranges"), [*keys, "range"])
        .groupBy(*target_ranges.columns, value_col)
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "n_below", col("n_below") + count_preceding([*keys, "range"], value_col)
        )
        .groupBy(*keys)
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
