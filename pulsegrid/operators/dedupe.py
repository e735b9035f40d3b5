"""Deduplicate readings, keeping the first row in load order even if later duplicates differ.

A reading's key is its participant, data type and timestamp. Null timestamps compare equal.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count, equal_null, lag, min_by, row_number, struct
from pyspark.sql.types import LongType, StructField

from pulsegrid.operators.parcels import shuffle_and_dedupe_by_day, flag_group_starts
from pulsegrid.schema import LOAD_ORDER, READING_KEY, SERIES_KEY, TIME
from pulsegrid.session import register_module_by_value

register_module_by_value(__name__)

# Columns added by `dedupe_within_downloads`.
LEAST_BEFORE, LEAST, GREATEST = EXTREMES = ("_least_before", "_least", "_greatest")

# Default for offsets outside a window partition, where null would be mistaken for a null timestamp.
_NULL_TIME_SENTINEL = -(1 << 62)


def first_copies(
    readings: DataFrame,
    within: Sequence[str] = (),
    order: Sequence[str] = LOAD_ORDER,
    packed: bool = False,
) -> DataFrame:
    """Keep the first row per reading key. Columns in ``within`` extend the key.

    This is robust to skew: Spark applies the rank limit in each task before the shuffle, so each
    task emits one row per key regardless of the number of duplicates. The key starts with the
    series columns, so adjacent rows share string values and compress well in shuffles, spills and
    files.

    Set ``packed`` when the job consumes all rows. Packing rows for the shuffle uses a fraction of
    the disk space, but blocks predicate pushdown and column pruning.
    """
    dedupe_key = [*READING_KEY, *within]
    if packed:
        return shuffle_and_dedupe_by_day(
            readings, [*dedupe_key, *order], distinct=dedupe_key
        )
    window = Window.partitionBy(*dedupe_key).orderBy(*order)
    ranked = readings.withColumn("_copy", row_number().over(window))
    return ranked.where("_copy = 1").drop("_copy")


def dedupe_within_downloads(
    readings: DataFrame,
    order: Sequence[str],
    mark: str,
    partition: Column | None = None,
) -> DataFrame:
    """Keep the first row per reading key and download. ``order`` must sort by download first.

    ``mark`` names a non-null integer column. Its minimum and maximum across all rows with the key
    are added as `LEAST` and `GREATEST`. `LEAST_BEFORE` is its minimum over the downloads that sort
    earlier, or null for the key's first row. ``partition`` is passed to
    `shuffle_and_dedupe_by_day`.
    """
    return shuffle_and_dedupe_by_day(
        readings,
        [*READING_KEY, *order],
        distinct=[*READING_KEY, "batch_folder", mark],
        finish=partial(_keep_first_per_download, mark=mark),
        added=[StructField(name, LongType()) for name in EXTREMES],
        partition=partition,
    )


def _keep_first_per_download(copies: pa.Table, mark: str) -> pa.Table:
    mark_values = copies[mark].to_numpy().astype(np.int64)
    is_first = flag_group_starts(copies, READING_KEY)
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    # Offset each group's values below all earlier groups so the running minimum resets per key.
    offsets = group_ids * (np.ptp(mark_values) + 1)
    extremes = (
        pa.array(
            np.roll(np.minimum.accumulate(mark_values - offsets) + offsets, 1),
            mask=is_first,
        ),
        pa.array(np.minimum.reduceat(mark_values, group_starts)[group_ids]),
        pa.array(np.maximum.reduceat(mark_values, group_starts)[group_ids]),
    )
    for name, values in zip(EXTREMES, extremes):
        copies = copies.append_column(name, values)
    return copies.filter(is_first | flag_group_starts(copies, ["batch_folder"]))


def find_duplicate_reading_keys(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per duplicated ``key``, which must include the participant and timestamp."""
    return shuffle_and_dedupe_by_day(
        readings.select(*key), key, finish=_keep_second_occurrences
    )


def _keep_second_occurrences(keys: pa.Table) -> pa.Table:
    is_first = flag_group_starts(keys, keys.column_names)
    return keys.filter(~is_first & np.roll(is_first, 1))


def count_copies(readings: DataFrame) -> DataFrame:
    """Deduplicate like `first_copies` and add each key's row count as ``n_copies``, in one pass."""
    non_key_cols = [name for name in readings.columns if name not in READING_KEY]
    first_row = min_by(struct(*non_key_cols), struct(*LOAD_ORDER))
    return (
        readings.groupBy(*READING_KEY)
        .agg(first_row.alias("first"), count("*").alias("n_copies"))
        .select(*READING_KEY, "first.*", "n_copies")
    )


def participant_day_window(date_col: str = "date_utc") -> WindowSpec:
    """Return a window partitioned by date, participant and sensor, ordered by timestamp."""
    return Window.partitionBy(date_col, *SERIES_KEY).orderBy(TIME)


def is_first_at_timestamp(order: WindowSpec) -> Column:
    """Return whether the row is the first with its timestamp in the window partition."""
    return ~equal_null(lag(TIME, 1, _NULL_TIME_SENTINEL).over(order), TIME)
