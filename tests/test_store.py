"""Tests for layered tables: incremental writes, read isolation and crash recovery."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import coalesce, col, lit

from pulsegrid.errors import InvalidInputError
from pulsegrid.sources.storage import Manifest
from pulsegrid.sources.store import MAX_LAYERS, KeyedTable
from tests.builders import collect_sorted_rows
from tests.stops import count_rows_on_disk, stopped_at


def open_store(manifest, name="values"):
    return KeyedTable(
        manifest, name, ["who", "n"], "who", coalesce(col("n") % 2, lit(-1)), 2
    )


@pytest.fixture
def store(spark, tmp_path):
    return open_store(Manifest(spark, str(tmp_path)))


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(
        list(rows), "who string, n int, value int"
    )


def test_random_updates_match_reference_dict(store, table):
    rng, expected = random.Random(0), {}
    keys = [(participant_id, n) for participant_id in "abc" for n in (None, 1, 2, 3)]
    for step, action in enumerate(
        "add add add delete add replace add compact add".split()
    ):
        changes = dict.fromkeys(rng.sample(keys, 5), step)
        updates_df = table((*key, value) for key, value in changes.items())
        if action == "add":
            matched_df = table((*key, 0) for key in changes.keys() & expected)
            store.append(updates_df, store.partitions_of(matched_df))
            expected |= changes
        elif action == "replace":
            store.replace(updates_df.drop("value"), updates_df)
            expected |= changes
        elif action == "delete":
            store.delete(updates_df.drop("value"))
            expected = {key: expected[key] for key in expected.keys() - changes}
        else:
            store.compact()
        actual = store.read().collect()
        assert (
            len(actual) == len(expected)
            and {row[:2]: row[2] for row in actual} == expected
        )


def test_append_is_incremental_and_layer_count_is_bounded(store, table, tmp_path):
    store.append(table(("a", 2 * n, 0) for n in range(100)))
    for step in range(1, MAX_LAYERS):
        updates_df = table([("a", 0, step), ("a", -2 * step, step)])
        store.append(updates_df, store.partitions_of(updates_df))
        assert count_rows_on_disk(tmp_path) == 100 + 2 * step
    assert store.superseded_folders() == []

    rows_before = collect_sorted_rows(store.read(), "*")
    store.add_missing(table([("a", 0, 99), ("a", 1000, 99)]))
    assert collect_sorted_rows(store.read(), "*") == [*rows_before, ("a", 1000, 99)]
    assert len(store.read().inputFiles()) == 1
    assert len(store.superseded_folders()) == MAX_LAYERS + 1


def test_schema_evolution_allows_new_and_missing_columns_but_rejects_type_changes(
    store, table
):
    store.append(table([("a", 1, 1)]))
    store.append(table([("a", 3, 3)]).withColumnRenamed("value", "outcome"))
    store.compact()
    assert collect_sorted_rows(store.read(), "n", "value", "outcome") == [
        (1, 1, None),
        (3, None, 3),
    ]
    with pytest.raises(AnalysisException, match="value"):
        store.append(table([("a", 5, 5)]).withColumn("value", lit("five")))


def test_tables_sharing_manifest_commit_atomically(spark, table, tmp_path):
    writer, reader = (Manifest(spark, str(tmp_path)) for _ in range(2))

    def write_both_tables():
        with writer.atomic():
            for name in ("left", "right"):
                open_store(writer, name).append(table([("a", 1, 1)]))
                assert (
                    open_store(writer, name).exists()
                    and not open_store(reader, name).exists()
                )

    with stopped_at():
        write_both_tables()
    for manifest in (writer, reader):
        with pytest.raises(InvalidInputError):
            open_store(manifest, "left").read()
    write_both_tables()
    assert [open_store(reader, name).read().count() for name in ("left", "right")] == [
        1,
        1,
    ]


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    slow_writer, fast_writer = (Manifest(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(FileExistsError), slow_writer.atomic():
        slow_writer.put("winner", "slow")
        fast_writer.put("winner", "fast")
    assert slow_writer.get("winner") == "fast"
