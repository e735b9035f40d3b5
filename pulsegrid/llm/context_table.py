"""Build the hash table of `pulsegrid.llm.context_mixing` from per-task event counts.

Counts are exact and sparse, so their size grows with the number of distinct contexts in the corpus.
They are shuffled as packed stripes (contiguous slot ranges), and the task that aggregates a stripe
also fills its slots.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegrid.llm.context_mixing import (
    CHECK_BITS,
    SLOT_BYTES,
    Events,
    build_slots,
    summed,
)
from pulsegrid.llm.documents import stored
from pulsegrid.llm.packed import as_bytes, binary_array, pack
from pulsegrid.session import shuffle_partitions

STRIPE_SCHEMA = "stripe long, events binary, counts binary"
TABLE_BITS = range(10, 27)

_STRIPE_BITS = 10
_EVENTS_PER_BATCH = 1 << 21


def as_stripes(
    event_batches: Iterable[Events], table_bits: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's events in bounded memory and yield them as `STRIPE_SCHEMA` batches."""
    for events, counts in _merge_event_batches(event_batches):
        stripe_ids, offsets = np.divmod(events, _events_per_stripe(table_bits))
        sizes = np.bincount(stripe_ids)
        nonempty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "stripe": nonempty,
                "events": binary_array(
                    offsets.astype(np.int32).view(np.uint8), 4 * sizes[nonempty]
                ),
                "counts": binary_array(counts.view(np.uint8), 8 * sizes[nonempty]),
            }
        )


def build_table(stripes_df: DataFrame, table_bits: int) -> np.ndarray:
    """Build a table of ``2 ** table_bits`` slots from the counts in all `STRIPE_SCHEMA` rows."""
    slots_df = (
        stripes_df.repartition(shuffle_partitions(stripes_df.sparkSession), "stripe")
        .sortWithinPartitions("stripe")
        .mapInArrow(
            partial(_fill_stripes, table_bits=table_bits),
            "slots binary, content binary",
        )
    )
    table = np.zeros((1 << table_bits, SLOT_BYTES), np.int8)
    for batch in stored(slots_df, "slots").toArrow().to_batches():
        slots, content = (pack(column).data for column in batch.columns)
        table[slots.view(np.int32)] = content.view(np.int8).reshape(-1, SLOT_BYTES)
    return table


def _events_per_stripe(table_bits: int) -> int:
    return 16 << (table_bits + CHECK_BITS - _STRIPE_BITS)


def _merge_event_batches(event_batches: Iterable[Events]) -> Iterator[Events]:
    buffer, n_buffered = [], 0
    for batch in event_batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= _EVENTS_PER_BATCH:
            yield summed(*buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield summed(*buffer)


def _fill_stripes(
    batches: Iterator[pa.RecordBatch], table_bits: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        (stripe, np.frombuffer(events, np.int32), np.frombuffer(counts, np.int64))
        for batch in batches
        for stripe, events, counts in zip(
            batch[0].to_pylist(), *map(as_bytes, batch.columns[1:])
        )
    )
    for stripe, stripe_rows in groupby(rows, itemgetter(0)):
        events, counts = reduce(
            summed, _merge_event_batches(row[1:] for row in stripe_rows)
        )
        event_offset = np.int64(stripe * _events_per_stripe(table_bits))
        slots, content = build_slots(events + event_offset, counts)
        yield pa.record_batch(
            {
                "slots": [slots.astype(np.int32).tobytes()],
                "content": [content.tobytes()],
            }
        )
