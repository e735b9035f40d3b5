"""Test that updates shuffle only affected rows and that jobs keep memory usage bounded."""

from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    timestamp_millis,
    xxhash64,
)

from pulsegrid.operators import parcels
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.minutes import minute_signals, build_minute_table
from pulsegrid.plans.audit import find_violations
from pulsegrid.plans.downloads import merge_readings, retract_download
from pulsegrid.plans.refresh import read_observations_for_days
from pulsegrid.plans.study import Study
from pulsegrid.schema import PARTICIPANT, READING_KEY, TIME
from pulsegrid.session import materialize
from pulsegrid.sources.tables import write_by_sensor, write_table
from tests.builders import collect_sorted_rows
from tests.traffic import N_READINGS, make_dense_readings, measure_shuffle_bytes

N_DAYS = 100
LAST_DAILY_READING_FILTER = "source_line = 599"


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@pytest.fixture
def study(spark, tmp_path):
    """Yield a study of dense readings, with auto-broadcast disabled to simulate large tables."""
    study = Study(spark, str(tmp_path), buckets=1)
    study.observations.append(make_dense_readings(spark))
    study.table("spare_copies").append(make_dense_readings(spark).limit(0))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield study


def download(spark, batch_folder, condition="true"):
    return (
        make_dense_readings(spark)
        .where(condition)
        .withColumn("batch_folder", lit(batch_folder))
    )


def shuffle_bytes_per_reading(spark, job):
    return measure_shuffle_bytes(spark, job) / N_READINGS


def test_retraction_does_not_shuffle_other_downloads(spark, study):
    merge_readings(study, download(spark, "b1", LAST_DAILY_READING_FILTER))
    assert shuffle_bytes_per_reading(spark, lambda: retract_download(study, "b1")) < 3
    assert collect_sorted_rows(
        study.observations.read(), "count(*)", "min(batch_folder)"
    ) == [(N_READINGS, "b5")]


def test_merge_shuffles_readings_once(spark, tmp_path):
    # The MD5 hash adds 16 incompressible bytes per reading.
    padded_df = make_dense_readings(spark).withColumn(
        "note", md5(concat(PARTICIPANT, "iso_date"))
    )
    assert (
        16
        < shuffle_bytes_per_reading(
            spark, lambda: merge_readings(Study(spark, str(tmp_path)), padded_df)
        )
        < 32
    )


def test_reading_days_to_refresh_does_not_shuffle_observations(spark, study):
    days_df = spark.range(5).selectExpr(
        f"'p' || id AS {PARTICIPANT}", "date'2024-01-02' AS date"
    )
    assert (
        shuffle_bytes_per_reading(
            spark, lambda: read_observations_for_days(study.observations, days_df)
        )
        < 1
    )
    assert (
        read_observations_for_days(study.observations, days_df).count()
        == 5 * N_READINGS // N_DAYS
    )


def test_delete_does_not_shuffle_unaffected_rows(spark, study):
    delete_keys_df = download(spark, "b5", LAST_DAILY_READING_FILTER).select(
        *READING_KEY, "batch_folder"
    )
    assert (
        shuffle_bytes_per_reading(
            spark, lambda: study.observations.delete(delete_keys_df)
        )
        < 2
    )
    assert collect_sorted_rows(
        study.observations.read(), "count(*)", "max(source_line)"
    ) == [(N_READINGS - N_DAYS, 598)]


def test_audit_shuffles_few_keys_and_reports_each_duplicate_once(spark, study):
    duplicates_df = download(spark, "b5", LAST_DAILY_READING_FILTER)
    study.observations.append(union_by_name([duplicates_df, duplicates_df]))
    study.table("spare_copies").append(download(spark, "b6", "source_line = 7"))
    assert shuffle_bytes_per_reading(spark, lambda: find_violations(study)) < 3
    assert (
        collect_sorted_rows(find_violations(study), "fault") == [("repeated",)] * N_DAYS
    )


def test_merge_on_read_shuffles_only_overlapping_rows(spark, study):
    for batch_folder in ("b2", "b1"):
        null_time_df = download(spark, batch_folder, "source_line = 0").withColumn(
            TIME, expr("bigint(NULL)")
        )
        df = union_by_name(
            [
                download(spark, batch_folder, LAST_DAILY_READING_FILTER),
                null_time_df.dropDuplicates([PARTICIPANT]),
            ]
        )
        study.observations.append(df, study.observations.partitions_of(df))
    assert shuffle_bytes_per_reading(spark, study.observations.read) < 3
    counts_df = study.observations.read().groupBy("batch_folder").count()
    assert dict(counts_df.collect()) == {"b1": N_DAYS + 5, "b5": N_READINGS - N_DAYS}


def test_duplicates_are_stored_once_without_extra_shuffle(spark, study):
    assert (
        shuffle_bytes_per_reading(
            spark, lambda: merge_readings(study, download(spark, "b6"))
        )
        < 10
    )
    merge_readings(study, download(spark, "b6", LAST_DAILY_READING_FILTER))
    assert study.read("spare_copies").count() == N_READINGS


def noise(spark):
    """Materialize 16 MB of incompressible data in eight files."""
    return materialize(
        spark.range(0, 2_000_000, 1, 8).select(xxhash64("id").alias("n")), "noise"
    )


def test_write_table_uses_small_tasks_and_preserves_session_config(spark, tmp_path):
    df = noise(spark)
    original_conf = spark.conf.getAll
    assert len(write_table(df, str(tmp_path), "copy").inputFiles()) >= 4
    assert spark.conf.getAll == original_conf


def test_sensor_dataset_timestamps_are_delta_encoded(spark, tmp_path):
    df = make_dense_readings(spark).withColumn("ts_utc", timestamp_millis(TIME))
    with setting(spark, "spark.sql.parquet.outputTimestampType", "INT96"):
        write_by_sensor(df.select("ts_utc", "data_type"), str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("part-*")) / N_READINGS < 0.5
    )


def test_merging_later_readings_for_same_days_does_not_shuffle_stored_rows(
    spark, study
):
    later_df = download(spark, "b6", LAST_DAILY_READING_FILTER).withColumn(
        TIME, col(TIME) + 1
    )
    assert (
        shuffle_bytes_per_reading(spark, lambda: merge_readings(study, later_df)) < 1.5
    )
    assert study.observations.read().count() == N_READINGS + N_DAYS


def test_arrow_batch_size_is_bounded_for_large_rows(spark, tmp_path):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"mb": [batch.nbytes / 1e6]}) for batch in batches)

    nights_df = spark.range(0, 3000, 1, 1).selectExpr(
        "sequence(id, id + 1439) AS minutes"
    )
    sizes_df = write_table(
        nights_df.mapInArrow(measure_batch_sizes, "mb double"), str(tmp_path), "sizes"
    )
    assert sizes_df.agg(F.max("mb")).first()[0] < 8


def capture_map_in_arrow_func(table, monkeypatch, job):
    """Return the first function ``job`` passes to ``mapInArrow`` so it can run in-process."""
    captured_funcs = []
    original = type(table).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original(df, func, schema)

    monkeypatch.setattr(type(table), "mapInArrow", spy_map_in_arrow)
    job(table)
    return captured_funcs[0]


def test_packing_frees_each_chunk_before_reading_next(spark, monkeypatch):
    pack = capture_map_in_arrow_func(
        make_dense_readings(spark),
        monkeypatch,
        lambda df: parcels.shuffle_and_dedupe_by_day(df, []),
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_mb = []

    def generate_batches():
        for _ in range(70):
            allocated_mb.append((pa.total_allocated_bytes() - baseline_bytes) / 1e6)
            yield pa.record_batch({"_group": [0] * 100, "text": ["x" * 10_000] * 100})

    assert len(list(pack(generate_batches()))) == 3
    assert max(allocated_mb) < 45


def test_duplicate_timestamps_are_delta_encoded(spark):
    beats_df = spark.range(N_READINGS).selectExpr(f"id DIV 3 * 800 AS {TIME}")
    for path in materialize(beats_df, "copies", compact=True).inputFiles():
        assert pq.read_metadata(path).row_group(0).column(0).encodings == (
            "DELTA_BINARY_PACKED",
        )


def test_compact_materialization_uses_small_tasks(spark):
    assert len(materialize(noise(spark), "copy", compact=True).inputFiles()) >= 4


def test_minute_signals_shuffle_size_is_bounded(spark):
    minute_spaced_time = col(TIME) + col("source_line") * 59_000
    minutes_df = build_minute_table(
        make_dense_readings(spark).withColumn(TIME, minute_spaced_time).repartition(4)
    )
    assert shuffle_bytes_per_reading(spark, lambda: minute_signals(minutes_df)) < 17
