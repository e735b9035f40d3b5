"""Test that packed and unpacked shuffles return the same rows regardless of group count."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, to_json

from pulsegrid.operators import dedupe, parcels
from pulsegrid.operators.clean import coerce_readings
from pulsegrid.schema import LOAD_ORDER, PARTICIPANT, READING_KEY
from tests.compare import assert_same


@pytest.fixture
def copies(spark, monkeypatch):
    """Generate readings with many duplicates, null keys, pre-1970 timestamps and non-ASCII text."""
    monkeypatch.setattr(parcels, "GROUP_ROWS", 200)
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "array('a', 'B', '～', '\U0001f600', NULL)[pmod(hash(id, 1), 5)] AS participant_id",
        "string(id % 2) AS data_type",
        "nullif(pmod(hash(id, 2), 60) - 30, 7) * 21600000L AS unix_timestamp_ms",
        "array('b', 'C', '～', '\U0001f600')[pmod(hash(id, 3), 4)] AS batch_folder",
        "nullif(string(id % 3), '0') AS source_file",
        "id AS source_line",
        "pmod(hash(id, 4), 5) AS turn",
        "if(id % 7 = 0, NULL, id / 3) AS bbi",
        "timestamp_micros(id) AS seen_at",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-10 01:59:00') AS on_the_wall",
    )
    return coerce_readings(df)


def test_packed_dedupe_matches_unpacked_dedupe(copies):
    assert_same(dedupe.first_copies(copies, packed=True), dedupe.first_copies(copies))
    assert dedupe.first_copies(copies.limit(0), packed=True).isEmpty()


def test_packing_preserves_nested_columns(copies):
    nested_col = expr(
        "(map('k', source_line) AS m, array(seen_at) AS a, decimal(turn) AS d)"
    )
    packed_df, unpacked_df = (
        dedupe.first_copies(copies.withColumn("nested", nested_col), packed=packed)
        for packed in (True, False)
    )
    assert_same(
        *(df.withColumn("nested", to_json("nested")) for df in (packed_df, unpacked_df))
    )


def test_dedupe_within_downloads_matches_window_functions(copies):
    key_window = Window.partitionBy(*READING_KEY)
    preceding_window = key_window.orderBy(*LOAD_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    turn_col = col("turn").cast("long")
    min_max_cols = (
        F.min(turn_col).over(preceding_window),
        F.min(turn_col).over(key_window),
        F.max(turn_col).over(key_window),
    )
    annotated_df = copies.withColumns(dict(zip(dedupe.EXTREMES, min_max_cols)))
    expected_df = dedupe.first_copies(annotated_df, within=["batch_folder"])
    assert_same(dedupe.dedupe_within_downloads(copies, LOAD_ORDER, "turn"), expected_df)


def test_repartition_for_write_splits_large_partition_and_preserves_rows(copies):
    df = copies.withColumn("part", expr(f"if({PARTICIPANT} = 'a', -1L, 3L)"))
    repartitioned_df = parcels.repartition_for_write(df, "part", READING_KEY).select(
        df.columns
    )
    assert_same(repartitioned_df, df)
    assert (
        repartitioned_df.where("part = 3")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )
