"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

A phrase's score is the minimum ratio of observed to expected count over all of its binary splits
(Church and Hanks, 1990; Schone and Jurafsky, 2001).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, split, struct

from pulsegrid.llm.documents import join_skewed_totals, stored
from pulsegrid.llm.phrase_counts import count_phrases
from pulsegrid.operators.ordering import add_rank

_PHRASE_KEY = ["lang", "phrase"]
_RESULT_COLUMNS = ["phrase", "count", "left_count", "right_count", "n_words", "score"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    nested_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations for each ``lang``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. Each row has a
    1-based ``rank``, the ``phrase`` and its ``count``, the ``left_count`` and ``right_count`` of
    its lowest-scoring split, the language's ``n_words``, and the ``score``: 1000 times the ratio
    at that split, floored using exact arithmetic. A phrase is excluded if a longer frequent phrase
    containing it has at least ``nested_percent`` percent of its count. See
    `phrase_counts.count_phrases` for the definition of a phrase.

    Ties between splits go to the first; ranking ties are broken by count, then phrase byte order.
    Texts are not truncated and rows are not deduplicated. Null and empty texts have no words, and
    a null language becomes 'und'. IDs and other columns are ignored, and empty input produces
    empty output.
    """
    counts = stored(count_phrases(docs, min_count, max_words), "phrase-counts")
    scored = stored(score_phrases(counts, nested_percent), "collocations")
    ranked = add_rank(scored, ["lang", desc("score"), desc("count"), "phrase"], "place")
    rank_offsets = ranked.groupBy("lang").agg(F.min("place").alias("first_place"))
    return (
        join_skewed_totals(ranked, rank_offsets, "lang")
        .select(
            "lang",
            (col("place") - col("first_place") + 1).alias("rank"),
            *_RESULT_COLUMNS,
        )
        .where(col("rank") <= top)
    )


def score_phrases(counts: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Score all collocations in the materialised output of `count_phrases`, without ranking."""
    phrases = counts.withColumn("length", size(split("phrase", " "))).where(
        "length > 1"
    )
    splits = _drop_nested_phrases(phrases, nested_percent).selectExpr(
        "*", "explode(sequence(1, length - 1)) AS cut"
    )
    part_exprs = {
        "left_count": "substring_index(phrase, ' ', cut)",
        "right_count": "substring_index(phrase, ' ', cut - length)",
    }
    for count_col, part_expr in part_exprs.items():
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"count AS {count_col}"
        )
        splits = splits.withColumn("part", expr(part_expr)).join(
            part_counts, ["lang", "part"]
        )
    lang_totals = counts.where("phrase = ''").selectExpr("lang", "count AS n_words")
    observed = "1000 * CAST(count AS decimal(38)) * n_words"
    expected = "CAST(left_count AS decimal(38)) * right_count"
    return (
        join_skewed_totals(splits, lang_totals, "lang")
        .withColumn("score", expr(f"({observed}) DIV ({expected})"))
        .groupBy(*_PHRASE_KEY, "count", "n_words")
        .agg(F.min(struct("score", "cut", *part_exprs)).alias("weakest"))
        .select("*", "weakest.*")
        .select("lang", *_RESULT_COLUMNS)
    )


def _drop_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``nested_percent`` of their count.

    Extending a phrase never increases its count, so only one-word extensions need checking.
    """
    subphrases = "substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)"
    superphrase_counts = (
        phrases.where("length > 2")
        .selectExpr("lang", f"explode(array({subphrases})) AS phrase", "count")
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("count").alias("holder_count"))
    )
    is_standalone = col("holder_count").isNull() | (
        100 * col("holder_count") < nested_percent * col("count")
    )
    return (
        phrases.join(superphrase_counts, _PHRASE_KEY, "left")
        .where(is_standalone)
        .drop("holder_count")
    )
