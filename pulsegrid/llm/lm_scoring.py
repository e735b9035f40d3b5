"""Score documents with a context-mixing language model, using a unigram model as a baseline."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    size,
)

from pulsegrid.llm import context_mixing
from pulsegrid.llm.context_table import (
    STRIPE_SCHEMA,
    TABLE_BITS,
    as_stripes,
    build_table,
)
from pulsegrid.llm.counters import sum_counters
from pulsegrid.llm.documents import stored, text_or_empty
from pulsegrid.llm.packed import pack

_BYTES_PER_BATCH = 8 << 20
_SCORES_SCHEMA = (
    "n_bytes long, n_tokens long, common_sum double, rare array<string>, bits double, doc_id long,"
    " held_out boolean"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = 22,
    common_tokens: int = 500_000,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score every row.

    Each text is tokenised into ASCII-lowercased words plus an end-of-text token. ``score`` is the
    log10 probability of the tokens' bytes under `pulsegrid.llm.context_mixing`, and
    ``bits_per_byte`` is the corresponding code length per byte. All contexts in the training texts
    are counted exactly, then hashed into a broadcast table of ``2 ** table_bits`` 16-byte slots.
    ``base_score`` is the tokens' log10 probability under a unigram model with add-one smoothing.
    The output also includes ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training) and ``train_tokens``.

    Counts for up to ``common_tokens`` of the most frequent tokens are broadcast, so that frequent
    words do not become hot join keys. The rest are joined, so the limit does not affect results.

    Null text is treated as empty and has only the end-of-text token. A null ``held_out`` is treated
    as false. Each row is scored in full and independently, regardless of its id, and duplicate rows
    all count in training. With no training rows, the base score is 0. Other columns are ignored,
    and empty input produces empty output.
    """
    if table_bits not in TABLE_BITS:
        raise ValueError(f"table_bits must be from {TABLE_BITS[0]} to {TABLE_BITS[-1]}")
    broadcast = docs.sparkSession.sparkContext.broadcast
    rows = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    training = rows.where(~col("held_out")).select("text")

    token_counts = training.mapInArrow(_count_tokens, "token string, n long")
    vocabulary = stored(
        token_counts.groupBy("token").agg(F.sum("n").alias("n")), "vocabulary"
    )
    freq_bucket = floor(log2("n"))
    bucket_stats = sorted(
        vocabulary.groupBy(freq_bucket).agg(count("*"), F.sum("n")).collect()
    )
    n_distinct, n_training = (
        sum(row[column] for row in bucket_stats) for column in (1, 2)
    )
    while sum(n_tokens for _, n_tokens, _ in bucket_stats) > common_tokens:
        bucket_stats.pop(0)
    common = vocabulary.where(
        freq_bucket.isin([row[0] for row in bucket_stats])
    ).toArrow()

    code = context_mixing.build_prefix_code(sum_counters(vocabulary, _count_bytes, 256))
    stripes = (
        source.mapInArrow(
            partial(count_fn, code=code, table_bits=table_bits), STRIPE_SCHEMA
        )
        for source, count_fn in (
            (training, _count_order_contexts),
            (vocabulary, _count_word_contexts),
        )
    )
    table = broadcast(build_table(DataFrame.union(*stripes), table_bits))

    score_fn = partial(_score_batches, common=broadcast(common), code=code, table=table)
    scored = rows.mapInArrow(score_fn, _SCORES_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = stored(scored, "scored")
    rare_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(vocabulary, "token")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_sum"))
    )
    log_total = math.log10(n_training + n_distinct + 1)
    return (
        scored.withColumn("n_common", col("n_tokens") - size("rare"))
        .join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "rare_sum"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            expr("n_common + n_rare").alias("n_known"),
            lit(n_training).cast("long").alias("train_tokens"),
            (expr("common_sum + rare_sum") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("bits") * -math.log10(2)).alias("score"),
            expr("bits / n_bytes").alias("bits_per_byte"),
        )
    )


def _tokenise(texts: pa.Array) -> Iterator[pa.ListArray]:
    """Tokenise texts in chunks of a few megabytes. An empty token marks the end of each text."""
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // _BYTES_PER_BATCH
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        padded = pc.binary_join_element_wise(pc.ascii_lower(texts[start:end]), "", " ")
        yield pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _encode_tokens(tokens: pa.ListArray, code: np.ndarray) -> list[bytes]:
    """Encode each text as model input, with a space after each word and a newline at the end."""
    texts = pc.binary_join(tokens, " ").cast(pa.binary()).to_pylist()
    return [context_mixing.spell(text + b"\n", code) for text in texts]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in _tokenise(batch["text"]):
            yield pa.record_batch(
                tokens.flatten().value_counts().flatten(), ["token", "n"]
            )


def _token_bytes(vocabulary: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the space-terminated tokens and each one's count in the model input."""
    is_end = pc.equal(vocabulary["token"], "")
    tokens = pc.if_else(is_end, "\n", vocabulary["token"])
    data, offsets = pack(pc.binary_join_element_wise(tokens, "", " "))
    counts = np.repeat(vocabulary["n"].to_numpy(), np.diff(offsets))
    counts[offsets[1:][is_end.to_numpy(zero_copy_only=False)] - 1] = 0
    return data, counts


def _count_bytes(vocabulary: pa.RecordBatch, counters: np.ndarray) -> None:
    np.add.at(counters, *_token_bytes(vocabulary))


def _count_order_contexts(
    batches: Iterator[pa.RecordBatch], code: np.ndarray, table_bits: int
) -> Iterator:
    chunks = (
        _encode_tokens(tokens, code)
        for batch in batches
        for tokens in _tokenise(batch["text"])
    )
    return as_stripes(
        (context_mixing.order_events(chunk, table_bits) for chunk in chunks), table_bits
    )


def _count_word_contexts(
    batches: Iterator[pa.RecordBatch], code: np.ndarray, table_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count word contexts. They never span words, so each distinct word is processed only once."""
    n_digits = np.array(
        [len(context_mixing.spell(bytes([byte]), code)) for byte in range(256)]
    )

    def build_events(vocabulary: pa.RecordBatch) -> context_mixing.Events:
        data, counts = _token_bytes(vocabulary)
        digits = context_mixing.spell(data.tobytes(), code)
        return context_mixing.word_events(
            digits, np.repeat(counts, n_digits[data]), table_bits
        )

    return as_stripes(map(build_events, batches), table_bits)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    common: Broadcast,
    code: np.ndarray,
    table: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded, baselines = [], []
        for tokens in _tokenise(batch["text"]):
            encoded += _encode_tokens(tokens, code)
            baselines.append(_unigram_stats(tokens, common.value))
        bits = pa.array(context_mixing.code_lengths(encoded, table.value))
        scored = pa.concat_batches(baselines).append_column("bits", bits)
        yield scored.append_column("doc_id", batch[0]).append_column(
            "held_out", batch[1]
        )


def _unigram_stats(tokens: pa.ListArray, common: pa.Table) -> pa.RecordBatch:
    """Return each text's size, the summed log counts of its common tokens, and its rare tokens."""
    flat_tokens = tokens.flatten()
    starts = tokens.offsets.to_numpy()[:-1]
    indices = pc.index_in(flat_tokens, common["token"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(common["n"].to_numpy() + 1), 0)
    rare_ends = np.add.reduceat(indices < 0, starts).cumsum()
    return pa.record_batch(
        {
            "n_bytes": np.add.reduceat(
                pc.binary_length(flat_tokens).to_numpy() + 1, starts
            ),
            "n_tokens": tokens.value_lengths().cast(pa.int64()),
            "common_sum": np.add.reduceat(log_counts[indices], starts),
            "rare": pa.ListArray.from_arrays(
                np.append(0, rare_ends), flat_tokens.filter(indices < 0)
            ),
        }
    )
