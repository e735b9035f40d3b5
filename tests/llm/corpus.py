"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th er an in re on ed ing ly ou sh st ea nd".split(),
    "de": "ein sch ung ach lich keit ver ge tz ü ö pf ie zu".split(),
}


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate reproducible pseudo-words from the syllables for ``lang``."""
    rng = random.Random(f"{lang}{seed}")
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=length)) for length in lengths
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def collect_by_doc_id(table: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(table.selectExpr("doc_id", column).collect())]
