"""Co-locate the rows of each participant-day by shuffling compressed batches instead of rows.

Consecutive readings are highly redundant. A reading takes about ten bytes in Parquet, but hundreds
as a row in a sort, which causes spills. Tasks therefore serialize their rows into compressed
Parquet blobs (the ``parcel`` column), one per group of participant-days. Spark shuffles the blobs,
and each group is deserialized and sorted independently.

The number of groups scales with the row count. A participant-day is never split, so it must fit in
worker memory. Filters and projections are not pushed down through the shuffle: apply them first.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from pulsegrid.operators.combine import day_hash_bucket
from pulsegrid.session import register_module_by_value

register_module_by_value(__name__)

GROUP_ROWS = 125_000
# Small enough that a task can sort or aggregate its rows in memory downstream.
_GROUPS_PER_TASK = 4
_CHUNK_BYTES = 32 << 20
_BATCH_ROWS = 10_000
_GROUP = "_group"


def shuffle_and_dedupe_by_day(
    rows: DataFrame,
    sort_cols: Sequence[str],
    distinct: Sequence[str] = (),
    finish: Callable[[pa.Table], pa.Table] | None = None,
    added: Sequence[StructField] = (),
    partition: Column | None = None,
) -> DataFrame:
    """Shuffle rows into groups of whole UTC participant-days, then sort and deduplicate each group.

    Groups are sorted by ``sort_cols``, and consecutive duplicates on the ``distinct`` columns are
    dropped. Duplicates are also dropped before the shuffle, so they cannot skew a group.
    ``finish`` receives each sorted group and appends the ``added`` columns. The rows are counted
    eagerly, which triggers a Spark job.

    ``partition`` maps each participant-day to an integer. Each group then holds a single partition
    value, so a partitioned write produces few files without another shuffle.
    """
    if partition is None:
        n_groups = max(ceil(rows.count() / GROUP_ROWS), 1)
        grouped = rows.withColumn(_GROUP, day_hash_bucket(n_groups))
    else:
        grouped, n_groups = _assign_shuffle_groups(rows, partition)
    return _shuffle_groups(grouped, n_groups, sort_cols, distinct, finish, added)


def repartition_for_write(
    rows: DataFrame, partition: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort so that writing by the integer column ``partition`` yields few files."""
    return shuffle_and_dedupe_by_day(rows, sort_cols, partition=col(partition))


def flag_group_starts(table: pa.Table, columns: Iterable[str]) -> np.ndarray:
    """Flag the rows that differ from the previous row in ``columns``. Nulls compare equal."""
    return _differs_from_previous(_ranks(table[name]) for name in columns)


def _assign_shuffle_groups(rows: DataFrame, partition: Column) -> tuple[DataFrame, int]:
    """Return the rows with a group ID, and the group count. IDs are contiguous per partition."""
    rows = rows.withColumn("_partition", partition)
    row_counts = dict(sorted(rows.groupBy("_partition").count().collect()))
    group_counts = [ceil(n_rows / GROUP_ROWS) for n_rows in row_counts.values()]
    *offsets, n_groups = accumulate(group_counts, initial=0)
    lookup = {"_partition": list(row_counts), "_first": offsets, "_share": group_counts}
    lookup = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in lookup.items()}
    )
    grouped = (
        rows.join(broadcast(rows.sparkSession.createDataFrame(lookup)), "_partition")
        .withColumn(_GROUP, col("_first") + day_hash_bucket(col("_share")))
        .drop(*lookup.column_names)
    )
    return grouped, max(n_groups, 1)


def _shuffle_groups(
    rows: DataFrame,
    n_groups: int,
    sort_cols: Sequence[str],
    distinct: Sequence[str] = (),
    finish: Callable[[pa.Table], pa.Table] | None = None,
    added: Sequence[StructField] = (),
) -> DataFrame:
    schema = rows.drop(_GROUP).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use map(): a loop would keep each chunk in memory while the next one is read.
        return map(serialize_chunk, _iter_table_chunks(batches))

    def serialize_chunk(chunk: pa.Table) -> pa.RecordBatch:
        chunk = _sort_and_dedupe(chunk, [_GROUP, *sort_cols], distinct)
        group_ids, starts = np.unique(chunk[_GROUP].to_numpy(), return_index=True)
        payload = chunk.drop_columns(_GROUP)
        bounds = pairwise([*starts, len(chunk)])
        blobs = [
            _serialize_table(payload.slice(start, end - start)) for start, end in bounds
        ]
        return pa.record_batch(
            {"number": group_ids, "parcel": pa.array(blobs, pa.binary())}
        )

    def process_group(blobs: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(blob.as_buffer()))
            for blob in blobs["parcel"]
        )
        group = pa.concat_tables(
            file.read(use_threads=False) for file in files
        ).combine_chunks()
        group = _sort_and_dedupe(group.cast(arrow_schema), sort_cols, distinct)
        group = finish(group) if finish else group
        return pa.Table.from_batches(group.to_batches(_BATCH_ROWS), group.schema)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_groups, max(parallelism, ceil(n_groups / _GROUPS_PER_TASK)))
    return (
        rows.mapInArrow(serialize_batches, "number long, parcel binary")
        .withColumn("task", expr(f"int(number * {n_tasks} DIV {n_groups})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "number")
        .applyInArrow(process_group, StructType([*schema, *added]))
    )


def _iter_table_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_and_dedupe(
    table: pa.Table, sort_cols: Sequence[str], distinct: Sequence[str]
) -> pa.Table:
    ranks = {name: _ranks(table[name]) for name in {*sort_cols, *distinct}}
    indices = np.lexsort([ranks[name] for name in reversed(sort_cols)])
    if distinct:
        indices = indices[
            _differs_from_previous(ranks[name][indices] for name in distinct)
        ]
    return table.take(indices)


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return 1-based dense ranks in Spark's sort order: nulls first, strings in byte order."""
    encoded = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    return (
        pc.rank(encoded.dictionary, null_placement="at_start")
        .take(encoded.indices)
        .to_numpy()
    )


def _differs_from_previous(rank_arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.any(
        [np.append(True, ranks[1:] != ranks[:-1]) for ranks in rank_arrays], axis=0
    )


def _serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Parquet bytes.

    Timestamps and line numbers increase in small steps, so they are delta-encoded. The other
    columns mostly have low cardinality, so they are dictionary-encoded.
    """
    delta_cols = [
        field.name
        for field in table.schema
        if pa.types.is_int64(field.type) or pa.types.is_timestamp(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[name for name in table.column_names if name not in delta_cols],
        column_encoding=dict.fromkeys(delta_cols, "DELTA_BINARY_PACKED"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
