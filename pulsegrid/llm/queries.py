"""Corpus operators with production settings, exposed as queries that take ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Where a result or its base columns can be expressed in plain SQL, ``sql/<query>.sql`` provides a
reference query for the tests.
"""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from pulsegrid.llm import quality_rules
from pulsegrid.llm.collocations import mine_collocations
from pulsegrid.llm.credentials import scan_secrets
from pulsegrid.llm.decontamination import decontaminate
from pulsegrid.llm.html_extraction import extract_main_text
from pulsegrid.llm.line_dedup import dedupe_lines
from pulsegrid.llm.lm_scoring import score_documents
from pulsegrid.llm.mixing import mix_to_targets
from pulsegrid.llm.resampling import importance_resample
from pulsegrid.llm.simhash import near_duplicate_groups
from pulsegrid.llm.substring_dedup import dedupe_substrings
from pulsegrid.llm.suffix_dedup import remove_repeated_strings
from pulsegrid.llm.target_resampling import resample_to_target
from pulsegrid.sources.tables import read_table

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Load the reference DuckDB SQL for a query. Not every query has a SQL file."""
    return (SQL_FOLDER / f"{query.__name__}.sql").read_text(encoding="utf-8")


def target_labels(labels: DataFrame) -> DataFrame:
    """Flag documents as targets if they are labelled high quality and not labelled toxic."""
    is_target = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return labels.select("doc_id", is_target.alias("is_target"))


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's language as its domain for data mixing."""
    languages = docs.select("doc_id", col("lang").alias("domain"))
    return languages.join(labels.select("doc_id"), "doc_id", "left_semi")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and whether it passes the current policy."""
    results = quality_rules.apply_policy(
        quality_rules.build_ledger(_read_documents(spark, data_dir))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = [
        name for name in results.columns if name not in (*leading_cols, "kept")
    ]
    return results.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus is recovered by dropping each rule from the current policy."""
    return quality_rules.compute_ablations(
        quality_rules.build_ledger(_read_documents(spark, data_dir))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document: counts, a digest of non-weak findings, all spans and links."""
    findings = col("findings")

    def count_findings(kind: str) -> Column:
        return size(F.filter(findings, lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_link(finding: Column) -> Column:
        return concat_ws(">", format_span(finding), format_span(finding["partner"]))

    def format_list(
        items: Column, formatter: Callable[[Column], Column] = format_span
    ) -> Column:
        return array_join(transform(items, formatter), ",")

    linked = F.filter(findings, lambda finding: finding["linked"])
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(
            format_list(F.filter(findings, lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_list(findings).alias("spans"),
        size(linked).cast("long").alias("n_linked"),
        format_list(linked, format_link).alias("links"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and its text with the matching passages removed."""
    cleaned = decontaminate(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "kept",
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six of seven corpus folds."""
    fold = crc32(col("doc_id").cast("string")) % 7
    return score_documents(_read_documents(spark, data_dir), held_out=fold == 2)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate, weighting sources and languages by sqrt(size)."""
    docs = _read_documents(spark, data_dir)
    mixture = mix_to_targets(
        docs, domain_labels(docs, read_table(spark, data_dir, "labels"))
    )
    posteriors = to_json("posteriors").alias("posteriors")
    return mixture.rates.select(
        "doc_id", "source", "domain", posteriors, "n_tokens", "rate", "n_copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedupe_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus from each document."""
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return dedupe_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_removed_chars",
        "n_repeated_chars",
        array_join(spans, ",").alias("removed_spans"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting high-quality text."""
    labels = target_labels(read_table(spark, data_dir, "labels"))
    sampled = importance_resample(_read_documents(spark, data_dir), labels)
    return sampled.select("doc_id", "log_weight", "sample_key", "kept")


def repeated_string_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte strings; return per-document counts and a retained-bytes digest."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and, if sampled, rank, targeting the benchmark."""
    target = read_table(spark, data_dir, "benchmark")
    sampled = resample_to_target(_read_documents(spark, data_dir), target)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring frequent collocations for each language."""
    short_names = {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    return mine_collocations(_read_documents(spark, data_dir)).withColumnsRenamed(
        short_names
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
