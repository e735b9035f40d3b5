"""Remove benchmark passages from training documents.

Documents stream through a suffix automaton of the test items, which tracks the longest match at
each word. The automaton is built once and broadcast, so the corpus is read once and not shuffled.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulsegrid.llm.automaton import ITEM_SEPARATOR, SuffixAutomaton
from pulsegrid.llm.documents import (
    DOC_KEY,
    Span,
    broadcast_with_code,
    remove_spans,
    merge_spans,
    spread,
    stored,
    text_bytes,
    with_results,
    to_working_rows,
)
from pulsegrid.llm.packed import split_by_bytes, byte_class, lower_case_words, pack

# A word consists of digits, letters and any non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORD_BYTES = byte_class(
    bytes(byte for byte in range(256) if _WORD_PATTERN.match(chr(byte)))
)

_BYTES_PER_BATCH = 1 << 22
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_FINDING_TYPES = {"word_spans": _SPANS_SCHEMA, "item_ids": "array<string>"}
_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, word_spans {_SPANS_SCHEMA}, item_ids array<string>, spans {_SPANS_SCHEMA},"
    " cleaned string"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    max_coverage: float = 0.5,
    shard_bytes: int = 32_000_000,
) -> DataFrame:
    """Remove passages that match ``benchmark`` (``item_id``, ``text``) from the documents.

    Matching ignores ASCII case and punctuation. A match is removed if it has at least ``min_words``
    words or covers a whole item. The result has the cleaned ``text`` and its ``n_chars``, plus
    columns describing the original text: ``n_words``, ``n_hit``, the removed ``spans`` in code
    points, the matching ``item_ids`` as sorted strings, and ``kept``, which is false if the
    fraction of matched words exceeds ``max_coverage``.

    In each task, an automaton uses about eight times the memory of its items. To bound this, the
    benchmark is split into shards of about ``shard_bytes``. Each additional shard costs one more
    corpus scan, which materializes only its matches.

    Null texts have no words and stay null. An item without words matches nothing; one without an
    id is removed but not listed. Item ids are deduplicated. See `pulsegrid.llm.documents` for the
    handling of ids, duplicate rows, other columns and empty input.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_bytes = items_df.agg(F.sum(length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        return broadcast_with_code(
            docs.sparkSession, _BenchmarkShard(shard_df.toArrow(), min_words)
        )

    df, match_dfs = to_working_rows(docs), []
    null_findings = [lit(None).cast(data_type) for data_type in _FINDING_TYPES.values()]
    for shard in map(broadcast_shard, range(1, n_shards)):
        matched_df = df.select(*DOC_KEY, _match_shard(shard, *null_findings)).where(
            "n_hit > 0"
        )
        match_dfs.append(
            stored(matched_df.select(*DOC_KEY, *_FINDING_TYPES), "matches")
        )
        shard.destroy()
    if match_dfs:
        agg_exprs = (flatten(collect_set(name)).alias(name) for name in _FINDING_TYPES)
        findings_df = stored(
            reduce(DataFrame.union, match_dfs).groupBy(*DOC_KEY).agg(*agg_exprs),
            "matches",
        )
        matches = _match_shard(broadcast_shard(0), *map(col, _FINDING_TYPES))
        df = df.join(findings_df, DOC_KEY, "left").select(*df.columns, matches)
    else:
        df = df.select("*", _match_shard(broadcast_shard(0), *null_findings))

    text = coalesce("cleaned", "text")
    is_kept = col("n_hit") <= max_coverage * col("n_words")
    df = df.withColumns(
        {"text": text, "n_chars": length(text).cast("long"), "kept": is_kept}
    )
    result_columns = (
        "text",
        "n_chars",
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "kept",
    )
    return with_results(docs, df, *result_columns)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat word array and per-text offsets that end with the total count."""
    packed = pack(texts)
    words, starts = lower_case_words(packed, _WORD_BYTES)
    return words, starts.searchsorted(packed.offsets)


class _BenchmarkShard:
    """A shard of benchmark items: their ids, vocabulary and word-level suffix automaton."""

    def __init__(self, items: pa.Table, min_words: int):
        words, offsets = _words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        word_ids = np.insert(encoded.indices.to_numpy(), offsets[:-1], ITEM_SEPARATOR)
        self._automaton = SuffixAutomaton(word_ids, min_words)

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[Span], list[str | None]]]:
        """Yield the word count, matched word spans and matching item ids for each text."""
        words, offsets = _words(texts)
        word_ids = (
            pc.index_in(words, self._vocabulary).fill_null(ITEM_SEPARATOR).to_numpy()
        )
        windows = self._automaton.find_windows(
            np.insert(word_ids, offsets[:-1], ITEM_SEPARATOR)
        )
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        word_counts = np.diff(offsets).tolist()
        bounds = windows[1].searchsorted(text_starts).tolist()
        for text_start, n_words, first, end in zip(
            text_starts, word_counts, bounds, bounds[1:]
        ):
            if first == end:
                yield n_words, [], []
                continue
            item_ids = self._item_ids.take(
                self._automaton.items_with(windows[2, first:end])
            )
            starts, ends = (windows[:2, first:end] - text_start).tolist()
            yield n_words, list(zip(starts, ends)), item_ids.to_pylist()


def _match_shard(shard: Broadcast, *findings: Column) -> Column:
    """Return each text's matches in a shard as columns, merged with other shards' ``findings``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def match_batch(
        texts: pa.Array, word_spans: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "word_spans": word_spans, "item_ids": item_ids}
        )
        results = [pa.array([], arrow_type)]
        for chunk in split_by_bytes(batch, "text", _BYTES_PER_BATCH):
            matches = shard.value.search(chunk["text"])
            prior_findings = (chunk[name].to_pylist() for name in _FINDING_TYPES)
            results.append(
                pa.array(
                    list(map(_cut, chunk["text"], matches, *prior_findings)), arrow_type
                )
            )
        return pa.concat_arrays(results)

    return spread(arrow_udf(match_batch, _MATCHES_SCHEMA)(text_bytes(), *findings))


def _cut(
    text: pa.Scalar,
    found: tuple,
    earlier_spans: list[dict] | None,
    earlier_ids: list[str] | None,
) -> tuple:
    n_words, word_spans, item_ids = found
    word_spans = merge_spans(
        [*word_spans, *((span["start"], span["end"]) for span in earlier_spans or ())]
    )
    if not word_spans:
        return n_words, 0, [], [], [], None
    original = text.as_py().decode()
    char_offsets = [word.span() for word in _WORD_PATTERN.finditer(original)]
    char_spans = [
        (char_offsets[start][0], char_offsets[end - 1][1]) for start, end in word_spans
    ]
    n_hit = sum(end - start for start, end in word_spans)
    item_ids = sorted({*item_ids, *(earlier_ids or ())} - {None})
    return (
        n_words,
        n_hit,
        word_spans,
        item_ids,
        char_spans,
        remove_spans(original, char_spans),
    )
