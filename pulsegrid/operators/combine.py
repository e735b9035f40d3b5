"""Union tables by column name and join them with null-safe key equality."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from pulsegrid.functions.time import DAY_MS, bucket
from pulsegrid.schema import PARTICIPANT, TIME

# Caps the broadcast size in `split_by_day_buckets`, regardless of the number of participant-days.
_DAY_HASH_BUCKETS = 1 << 22


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return null_safe_join(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``: the complement of `semi_join`."""
    return null_safe_join(df, keys, keys.columns, "left_anti")


def day_hash_bucket(n_buckets: Column | int = _DAY_HASH_BUCKETS) -> Column:
    """Hash a reading's participant and UTC day to a bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(PARTICIPANT, bucket(TIME, DAY_MS)), lit(n_buckets))


def split_by_day_buckets(
    readings: DataFrame, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those whose `day_hash_bucket` is in ``buckets`` and the rest.

    ``buckets`` must have one column. The split lets a join on a few days avoid shuffling the rest.
    Because of hash collisions, the first DataFrame may include other days too.
    """
    target_buckets = broadcast(buckets.toDF("_slot").distinct())
    condition = day_hash_bucket() == col("_slot")
    return readings.join(target_buckets, condition, "left_semi"), readings.join(
        target_buckets, condition, "left_anti"
    )


def split_by_time_overlap(
    readings: DataFrame, other: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those that may match ``other`` on participant and time, and the rest.

    This narrows `split_by_day_buckets` to the time range that ``other`` covers in each bucket.
    """
    bounds = F.min(TIME).alias("_from"), F.max(TIME).alias("_to")
    time_ranges = broadcast(
        other.groupBy(day_hash_bucket().alias("_slot")).agg(*bounds)
    )
    is_in_range = expr(f"coalesce({TIME} >= _from AND {TIME} <= _to, true)")
    condition = (day_hash_bucket() == col("_slot")) & is_in_range
    return readings.join(time_ranges, condition, "left_semi"), readings.join(
        time_ranges, condition, "left_anti"
    )
