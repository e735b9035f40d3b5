"""Tests for the corpus queries and the pipeline on the sample tables."""

import html
import re
import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, explode, expr, split

import corpus_pipeline
from pulsegrid.llm import queries
from pulsegrid.llm.decontamination import decontaminate
from pulsegrid.sources.tables import read_table, table_path, write_tables
from tests.compare import assert_same, data_folder
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.repeated_string_removals,
        queries.top_collocations,
    ],
)
def test_base_columns_match_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(table_path(folder, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(queries.load_sql(query)).to_arrow_table()
    assert_same(query(spark, folder).select(expected.column_names), expected)


def test_page_texts_match_article_element_blocks(spark, folder):
    pages = queries.page_texts(spark, folder).join(
        read_table(spark, folder, "pages"), "page_id"
    )
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(" ".join(words) for words in blocks if words)


def test_pipeline_cleans_deduplicates_and_rebalances_corpus(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    docs = mixed.where("copy = 1")
    original = read_table(spark, folder, "documents")
    assert docs.count() > 0.5 * original.count()

    labelled = docs.join(read_table(spark, folder, "labels"), "doc_id")
    assert labelled.agg(avg("quality")).first()[0] > 0.98
    lines = docs.select(explode(split("text", "\n")).alias("line")).where(
        "length(line) > 9"
    )
    assert lines.count() == lines.distinct().count()
    assert (
        decontaminate(docs, read_table(spark, folder, "benchmark"))
        .where("n_hit > 0")
        .isEmpty()
    )
    assert docs.where("n_chars != length(text)").isEmpty()

    english_ratio = expr("sum(if(lang = 'en', n_chars, 0)) / sum(n_chars)")
    assert (
        mixed.agg(english_ratio).first()[0]
        < original.agg(english_ratio).first()[0] - 0.1
    )


def test_pipeline_removes_near_duplicates_without_leaving_fragments(spark, tmp_path):
    originals = [
        [generate_text(10 * n + line, 1500) for line in range(2)] for n in range(8)
    ]
    texts = ["\n".join(lines) for lines in originals]
    # Half of this document is new, so it is not a near-duplicate and its unique line is retained.
    texts.append(f"{originals[0][0]}\n{generate_text(999, 1500)}")
    for first, second in originals:
        texts += [
            f"{first}\n{second} edited",
            f"{first} {second}",
            f"{first}\n{second[:200]}",
        ]
    tables = {
        "documents": make_documents(spark, texts),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([], "item_id long, text string"),
    }
    write_tables(tables, str(tmp_path))
    expected = [*texts[: len(originals)], generate_text(999, 1500)]
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)), "text") == expected
    )
