"""Shared conventions and helpers for corpus operators.

An operator takes a DataFrame with ``doc_id`` and ``text``, and returns each input row once, with
result columns added. Unless its docstring says otherwise:

- Other columns pass through. A result column replaces an input column of the same name.
- Rows with the same ``doc_id`` and ``text`` are one document and get the same result.
- "Earlier" means a smaller ``doc_id``. Null ids sort last, and a hash of the text breaks ties.
- Texts are processed in full, regardless of length. Empty input gives an empty result.
"""

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulsegrid.session import materialize, shuffle_partitions

DOC_KEY = ["doc_rank", "text_hash"]
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

Span = tuple[int, int]

_MAX_RANK = 2**63 - 1
_ROWS_PER_BATCH = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_working_rows(docs: DataFrame, **derived: Column) -> DataFrame:
    """Select ``doc_id``, ``text``, `DOC_KEY` (the document identity and sort key) and ``derived``.

    Input columns are carried along under positional aliases to avoid name collisions.
    """
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    key_columns = coalesce(doc_id, lit(_MAX_RANK)), xxhash64(text)
    working_df = docs.select("*", doc_id, text, *key_columns, *derived.values())
    return working_df.toDF(
        *input_column_aliases(docs), "doc_id", "text", *DOC_KEY, *derived
    )


def input_column_aliases(docs: DataFrame) -> list[str]:
    """Return the aliases that `to_working_rows` gives to the columns of ``docs``."""
    return [f"input_{position}" for position in range(len(docs.columns))]


def with_results(
    docs: DataFrame, working_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Restore the columns of ``docs`` from ``working_df`` and add ``result_columns``."""
    sources = dict(zip(docs.columns, input_column_aliases(docs)))
    for column in result_columns:
        sources = {
            column if name.lower() == column else name: source
            for name, source in sources.items()
        }
        sources[column] = column
    return working_df.select(*sources.values()).toDF(*sources)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, where Python's ``lower`` and ``split`` affect only ASCII."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def uniform_draw(seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1), deterministic per document and seed."""
    return (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / 2.0**52


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline it into a lambda, which would recompute it for each element.
    """
    return transform(array(value), func)[0]


def spread(struct: Column) -> Column:
    """Expand an expensive struct into columns so that a later filter does not recompute it."""
    return inline(array(struct))


def rowwise_arrow_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a per-row function as an Arrow UDF, using small batches to limit live Python objects."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
            values = (
                column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Call `materialize` on the DataFrame and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_skewed_totals(
    df: DataFrame, totals_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on a potentially skewed join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, which an
    aggregate does not. Once materialized, it does, or it is found to be small and is broadcast.
    """
    return df.join(stored(totals_df, f"by-{key}"), key, how)


def salted_join(
    df: DataFrame, totals_df: DataFrame, keys: list[str], by: str
) -> DataFrame:
    """Inner join to ``totals_df`` (one row per key), salting the keys with a hash of column ``by``.

    Each total is replicated only to the tasks that receive rows for its key. ``df`` is read twice.
    """
    salt = pmod(xxhash64(by), lit(shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("salt", salt)
    replicated_df = stored(
        salted_df.select(*keys, "salt").distinct().join(totals_df, keys), "spread"
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample at most ``max_labels`` rows with a non-null ``doc_id`` and add a broadcast hint."""
    non_null_df = labels.where(col("doc_id").isNotNull())
    return broadcast(
        stored(non_null_df.orderBy(xxhash64("doc_id")).limit(max_labels), "labels")
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge those that are adjacent or overlapping."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: str, spans: list[Span]) -> str:
    """Remove the spans from the text. They must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
