"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the raw ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last return `DOCUMENT_COLUMNS`; other input
columns are dropped to avoid name collisions. All columns are nullable, texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm.decontamination import decontaminate
from pulsegrid.llm.documents import stored
from pulsegrid.llm.line_dedup import dedupe_lines, original_texts
from pulsegrid.llm.mixing import mix_to_targets
from pulsegrid.llm.queries import domain_labels, target_labels
from pulsegrid.llm.resampling import importance_resample
from pulsegrid.llm.simhash import drop_near_duplicates, near_duplicate_groups
from pulsegrid.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, targeting documents labelled high-quality and non-toxic.

    Null and empty texts get a neutral weight. Duplicate rows are kept or dropped together.
    """
    labels = target_labels(read_table(spark, sf_dir, "labels"))
    return importance_resample(docs, labels).where("kept").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and documents that shrink over 80%.

    Null and blank texts have no lines and are kept. Duplicate rows get the same result.
    """
    retention_filter = (
        "size(removed_lines) < n_lines AND n_removed_chars <= 4 * n_chars"
    )
    return (
        dedupe_lines(docs)
        .where(f"n_lines = 0 OR ({retention_filter})")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row per near-duplicate cluster (4-word SimHash, Hamming distance <= 4).

    Line deduplication removes the lines that near-duplicates share, which hides their similarity.
    Rows are therefore clustered twice: by their current text and by their original raw text.

    Null and blank texts form one cluster, as do duplicate rows.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    simhash_params = {"shingle_words": 4, "radius": 4}
    raw_docs = original_texts(docs, read_table(spark, sf_dir, "documents"))
    duplicates = near_duplicate_groups(raw_docs, **simhash_params).where(
        "doc_id > component_id"
    )
    duplicates = stored(duplicates.select("doc_id"), "raw-copies")
    return drop_near_duplicates(docs, **simhash_params).join(
        duplicates, "doc_id", "left_anti"
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that mostly consist of them.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    cleaned = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.where("kept").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources and languages weighted by the square root of their size, one row per ``copy``.

    Null sources count as one source. Null and empty texts are sampled too, but add no tokens.
    Duplicate rows are sampled the same number of times.
    """
    mixture = mix_to_targets(
        docs, domain_labels(docs, read_table(spark, sf_dir, "labels"))
    )
    return mixture.sample().select(
        *DOCUMENT_COLUMNS, "domain", "n_tokens", "rate", "copy"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each result as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
