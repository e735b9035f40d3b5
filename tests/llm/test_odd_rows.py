"""Edge cases for all operators and stages: nulls, extreme texts, duplicates, name collisions, empty input."""

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from pulsegrid.llm import quality_rules
from pulsegrid.llm.credentials import scan_secrets
from pulsegrid.llm.decontamination import decontaminate
from pulsegrid.llm.html_extraction import extract_main_text
from pulsegrid.llm.line_dedup import dedupe_lines
from pulsegrid.llm.lm_scoring import score_documents
from pulsegrid.llm.mixing import mix_to_targets
from pulsegrid.llm.queries import domain_labels, target_labels
from pulsegrid.llm.resampling import importance_resample
from pulsegrid.llm.simhash import near_duplicate_groups
from pulsegrid.llm.substring_dedup import dedupe_substrings
from pulsegrid.llm.suffix_dedup import remove_repeated_strings
from pulsegrid.llm.target_resampling import resample_to_target
from pulsegrid.sources.tables import read_table, write_table, write_tables
from tests.compare import prefetch_test_results
from tests.llm.corpus import SCHEMA, generate_text

NULL_TEXT, EMPTY, LONG, REPEATED, SHARED_ID = range(1, 6)
LONG_DOC_WORD_COUNT = 60_000
ROWS = [
    (None, None, None, None, None),
    (None, generate_text(0), "en", "web", None),
    (NULL_TEXT, None, "en", "web", 0),
    (EMPTY, "", None, "web", 0),
    (LONG, generate_text(1, LONG_DOC_WORD_COUNT), "en", None, 0),
    *[(REPEATED, generate_text(2, lang="de"), "de", "books", 0)] * 3,
    (SHARED_ID, generate_text(3), "en", "web", 0),
    (SHARED_ID, generate_text(4) + " \x00 🙂\r\n", "en", "web", 0),
]
# The operators' output and intermediate column names, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc_rank text_hash input_0 input_1 row copy count fingerprint KEPT rate domain is_target line"
    " spans n_words n_lines n_tokens staying starts bucket word host tokens item_ids a.b x`y"
    " data lone unique anchor copies start n_bytes weight score rank"
).split()


def _as_pages(docs):
    markup = concat(lit("<p>"), "text")
    return docs.withColumns(
        {"page_id": col("doc_id"), "url": col("lang"), "html": markup}
    )


# Each operator, paired with its expected output for null and empty texts.
OPERATORS = {
    "simhash": (
        lambda docs, _: near_duplicate_groups(docs),
        {"fingerprint": "0" * 16, "component_id": NULL_TEXT, "group_size": 3},
    ),
    "rules": (
        lambda docs, _: quality_rules.apply_policy(quality_rules.build_ledger(docs)),
        {"n_words": 0, "kept": False, "failed_rules": "too_few_words"},
    ),
    "secrets": (lambda docs, _: scan_secrets(docs), {"findings": []}),
    "benchmark": (
        lambda docs, load_table: decontaminate(docs, load_table("benchmark")),
        {"n_words": 0, "n_hit": 0, "item_ids": [], "kept": True},
    ),
    "scores": (
        lambda docs, _: score_documents(docs, col("doc_id") == SHARED_ID),
        {"n_tokens": 1, "n_known": 1, "held_out": False},
    ),
    "mixing": (
        lambda docs, load_table: mix_to_targets(
            docs, domain_labels(docs, load_table("labels"))
        ).rates,
        {"n_tokens": 0, "domain": "en"},
    ),
    "pages": (
        lambda docs, _: extract_main_text(_as_pages(docs)).withColumnRenamed(
            "page_id", "doc_id"
        ),
        {"text": "", "n_chars": 0},
    ),
    "lines": (lambda docs, _: dedupe_lines(docs), {"n_lines": 0, "removed_lines": []}),
    "passages": (
        lambda docs, _: dedupe_substrings(docs),
        {"spans": [], "n_removed_chars": 0},
    ),
    "resampling": (
        lambda docs, load_table: importance_resample(
            docs, target_labels(load_table("labels"))
        ),
        {"log_weight": 0, "kept": True},
    ),
    "strings": (
        lambda docs, _: remove_repeated_strings(docs),
        {"n_bytes": 0, "n_removed": 0, "spans": [], "kept_bytes": b""},
    ),
    "target": (
        lambda docs, load_table: resample_to_target(docs, load_table("benchmark")),
        {"n_features": 0, "weight": 0, "rank": None},
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-corpus"))
    labels = [
        (None, 0, 0),
        (NULL_TEXT, None, None),
        (LONG, 1, None),
        *[(REPEATED, 1, 0)] * 2,
    ]
    items = [
        (None, "not in any text"),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 12))] * 2,
    ]
    tables = {
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    write_tables(
        {name: df.withColumn("lang", lit(0)) for name, df in tables.items()}, folder
    )
    docs = write_table(spark.createDataFrame(ROWS, SCHEMA), folder, "documents")
    docs = docs.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )

    def run_case(name, has_rows):
        input_df = docs.where(lit(has_rows))
        if name in STAGES:
            return STAGES[name](spark, input_df, folder).toArrow()
        return OPERATORS[name][0](
            input_df, lambda table: read_table(spark, folder, table)
        ).toArrow()

    yield from prefetch_test_results(request, run_case)


@pytest.mark.parametrize(("name", "has_rows"), [(name, True) for name in OPERATORS])
def test_operators_return_expected_results_for_edge_case_rows(name, has_rows, results):
    rows = results[name, has_rows].result().to_pylist()
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row[0]) for row in ROWS
    )
    expected_for_empty = OPERATORS[name][1]
    for row in rows:
        if row["doc_id"] in (NULL_TEXT, EMPTY):
            assert {
                column: row[column] for column in expected_for_empty
            } == expected_for_empty
        assert {row.get(column, "theirs") for column in ("a.b", "x`y", "doc_rank")} == {
            "theirs"
        }
    first, *duplicates = (row for row in rows if row["doc_id"] == REPEATED)
    assert duplicates == [first] * 2
    (long_doc,) = (row for row in rows if row["doc_id"] == LONG)
    assert long_doc.get("text", generate_text(1, LONG_DOC_WORD_COUNT)) == generate_text(
        1, LONG_DOC_WORD_COUNT
    )
    assert long_doc.get("n_words", "theirs") in ("theirs", LONG_DOC_WORD_COUNT)


@pytest.mark.parametrize(("name", "has_rows"), [(name, True) for name in STAGES])
def test_stages_preserve_document_columns_and_expected_rows(name, has_rows, results):
    table = results[name, has_rows].result()
    assert table.column_names[:5] == corpus_pipeline.DOCUMENT_COLUMNS
    ids = table["doc_id"].to_pylist()
    if name == "source_mixing":
        assert ids.count(REPEATED) > 3 and ids.count(REPEATED) % 3 == 0
    elif name == "simhash_near_dedup":
        assert sorted(ids, key=str) == [
            NULL_TEXT,
            LONG,
            REPEATED,
            SHARED_ID,
            SHARED_ID,
            None,
        ]
    else:
        assert table.shape == (len(ROWS), 5) and table["text"].null_count == 2


@pytest.mark.parametrize(
    ("name", "has_rows"), [(name, False) for name in (*OPERATORS, *STAGES)]
)
def test_empty_input_returns_empty_output(name, has_rows, results):
    table = results[name, has_rows].result()
    assert table.num_rows == 0 and "doc_id" in table.column_names
