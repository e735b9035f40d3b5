"""Aggregate a fixed-size counter array over a whole corpus."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CountFn = Callable[[pa.RecordBatch, np.ndarray], None]

_NUM_STRIPES = 2048
_STRIPE_SCHEMA = "start long, end long, width long, packed binary"
_CODEC = "zstd"


def sum_counters(df: DataFrame, count: CountFn, size: int) -> np.ndarray:
    """Return ``size`` counters accumulated by calling ``count(batch, counters)`` on every batch.

    Each task computes partial counts, which are shuffled and merged in stripes (contiguous ranges),
    so no process ever holds more than one counter array. Counts must not be negative.
    """
    partial_sums_df = df.mapInArrow(
        partial(_as_stripes, count=count, size=size), _STRIPE_SCHEMA
    )
    merge_stripes = partial(_as_stripes, count=_add_stripes, size=size)
    sums_df = partial_sums_df.repartition("start").mapInArrow(
        merge_stripes, _STRIPE_SCHEMA
    )
    return _accumulate_counters(sums_df.toArrow().to_batches(), _add_stripes, size)


def _accumulate_counters(
    batches: Iterable[pa.RecordBatch], count: CountFn, size: int
) -> np.ndarray:
    counters = np.zeros(size, np.int64)
    for batch in batches:
        count(batch, counters)
    return counters


def _as_stripes(
    batches: Iterator[pa.RecordBatch], count: CountFn, size: int
) -> Iterator:
    """Accumulate a partition's counters and yield the nonzero stripes, compressed.

    Most counts are small, so each stripe is first downcast to the narrowest dtype that fits.
    """
    counters = _accumulate_counters(batches, count, size)
    stripe_size = math.ceil(size / _NUM_STRIPES)
    stripes = []
    for start in range(0, size, stripe_size):
        end = min(start + stripe_size, size)
        if max_count := counters[start:end].max():
            values = counters[start:end].astype(np.min_scalar_type(max_count))
            packed = pa.compress(values.tobytes(), _CODEC, asbytes=True)
            stripes.append(
                {"start": start, "end": end, "width": values.itemsize, "packed": packed}
            )
    if stripes:
        yield pa.RecordBatch.from_pylist(stripes)


def _add_stripes(stripes: pa.RecordBatch, counters: np.ndarray) -> None:
    for start, end, width, packed in zip(
        *(column.to_pylist() for column in stripes.columns)
    ):
        decompressed = pa.decompress(
            packed, (end - start) * width, _CODEC, asbytes=True
        )
        counters[start:end] += np.frombuffer(decompressed, f"u{width}").astype(np.int64)
