"""Test that study updates are atomic, incremental and equivalent to a full reload."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pulsegrid.operators import sleep
from pulsegrid.operators.beats import daily_beats
from pulsegrid.operators.clean import clean_observations
from pulsegrid.operators.daily import daily_features
from pulsegrid.operators.minutes import build_minute_table
from pulsegrid.plans import refresh
from pulsegrid.plans.downloads import apply_download, merge_download, retract_download
from pulsegrid.plans.study import Study
from pulsegrid.schema import PARTICIPANT, TIME, WEAR_MINUTES
from pulsegrid.sources.store import KeyedTable
from tests.builders import (
    BEAT,
    HEART_RATE,
    epoch_ms,
    make_reading,
    make_readings_df,
    make_resting_readings,
    make_series,
    collect_sorted_rows,
)
from tests.compare import assert_same
from tests.stops import count_rows_on_disk, stopped_at

INITIAL_READINGS = [
    make_reading(BEAT, epoch_ms("2024-01-01 12:00"), 700),
    make_reading(BEAT, epoch_ms("2024-02-01 23:58"), 800),
    make_reading(BEAT, epoch_ms("2024-04-01 12:00"), 900),
]
LATE_READINGS = [
    make_reading(BEAT, epoch_ms("2024-02-02 00:01"), 810, batch_folder="b9"),
    make_reading(BEAT, epoch_ms("2024-04-01 12:00"), None, batch_folder="b1"),
]
STORED_SUMMARIES = (*refresh.MAIN_SUMMARIES, "daily_state_summary")


@pytest.fixture
def study(spark, tmp_path):
    study = Study(spark, str(tmp_path))
    merge_download(study, make_readings_df(spark, INITIAL_READINGS))
    return study


def assert_matches_full_reload(study, rows):
    observations_df = clean_observations(make_readings_df(study.spark, rows))
    nights_df = sleep.score_and_number_nights(build_minute_table(observations_df))
    expected = {
        "observations": observations_df.select(study.observations.read().columns),
        "daily_all": daily_features(observations_df),
        "period_summary": sleep.period_summary(sleep.state_runs(nights_df)),
        "daily_state_summary": sleep.daily_state_summary(nights_df),
    }
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_same, map(study.read, expected), expected.values()))


def test_merge_is_atomic_idempotent_and_preserves_all_columns(spark, study):
    observations = study.observations
    download_df = make_readings_df(spark, LATE_READINGS).withColumnRenamed(
        "spo2", "breaths_per_minute"
    )
    download_df = download_df.withColumns(
        dict.fromkeys(["outcome", "date"], lit("theirs"))
    )
    before_df = observations.read()
    with stopped_at():
        merge_download(study, download_df)
    assert_same(observations.read(), before_df)

    assert collect_sorted_rows(merge_download(study, download_df), "outcome") == [
        ("inserted",),
        ("replaced",),
    ]
    after_df = observations.read()
    assert [
        row[1:] for row in collect_sorted_rows(after_df, TIME, "bbi", "outcome", "date")
    ] == [
        (700, None, None),
        (800, None, None),
        (810, "theirs", "theirs"),
        (None, "theirs", "theirs"),
    ]
    assert set(after_df.columns) == {*before_df.columns, *download_df.columns}
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())

    superseded = study.superseded_folders()
    assert (
        collect_sorted_rows(merge_download(study, download_df), "outcome")
        == [("kept",)] * 2
    )
    assert set(observations.read().inputFiles()) == set(after_df.inputFiles())
    assert study.superseded_folders() == superseded
    assert collect_sorted_rows(study.read("spare_copies"), "bbi") == [(900,)]


def test_merge_writes_only_changed_rows(spark, tmp_path):
    cohort_rows = [
        make_reading(HEART_RATE, epoch_ms(day), 60, f"p{i}")
        for i in range(40)
        for day in ("2024-01-01", "2024-02-01")
    ]
    merge_download(
        Study(spark, str(tmp_path), buckets=8), make_readings_df(spark, cohort_rows)
    )

    reopened_study = Study(spark, str(tmp_path))
    late_row = make_reading(HEART_RATE, epoch_ms("2024-01-01", 1), 61, "p7")
    corrected_row = make_reading(
        HEART_RATE, epoch_ms("2024-02-01"), 62, "p9", batch_folder="b1"
    )
    merge_download(
        reopened_study, make_readings_df(spark, [*cohort_rows, late_row, corrected_row])
    )
    assert reopened_study.observations.buckets == 8
    stored_df = reopened_study.observations.read()
    assert collect_sorted_rows(stored_df, "count(*)", "max(beats_per_minute)") == [
        (81, 62)
    ]
    assert count_rows_on_disk(tmp_path / "observations") == len(cohort_rows) + 2


def test_merge_resolves_column_name_collisions_across_downloads(spark, study):
    first_df, second_df = (make_readings_df(spark, [row]) for row in LATE_READINGS)
    merge_download(study, first_df.withColumn("temp-c", lit(1)))
    merge_download(study, second_df.withColumns({"temp_c": lit(2), "temp-c": lit(3)}))
    stored_df = study.observations.read().where("temp_c IS NOT NULL")
    assert collect_sorted_rows(stored_df, "temp_c", "temp_c_2") == [(1, None), (3, 2)]


def test_retractions_persist_and_match_full_reload_of_remaining_downloads(
    spark, tmp_path
):
    downloads = {
        # Contains p's earliest readings, bad values in the middle of a night, and all of q's data.
        "b1": [
            *make_resting_readings("2023-12-20 19:50", [5] * 30),
            *make_resting_readings("2024-01-01 22:30", [99] * 20),
            *make_resting_readings("2024-01-05 22:00", [5] * 30, "q"),
            make_reading(BEAT, epoch_ms("2024-02-02 00:01"), 810),
            make_reading(HEART_RATE, None, 61),
        ],
        # Contains conflicting duplicates of b1's bad minutes, and p's latest readings.
        "b2": [
            *make_resting_readings("2024-01-01 22:35", [77] * 60),
            *make_series(HEART_RATE, "2024-05-01 12:00", [60] * 9),
            make_reading(HEART_RATE, None, 62),
        ],
        # The final minutes count as wear time only if the participant has no later readings.
        "b5": [
            *INITIAL_READINGS,
            *make_resting_readings("2024-01-01 22:00", [5] * 80),
            *make_series(HEART_RATE, "2024-04-02 19:56", [60] * 4),
        ],
    }
    rows = [
        {**row, "batch_folder": name} for name in downloads for row in downloads[name]
    ]
    rows = [{**row, "source_line": line} for line, row in enumerate(rows)]
    apply_download(
        Study(spark, str(tmp_path), with_times=True),
        make_readings_df(spark, rows),
        STORED_SUMMARIES,
    )
    study = Study(spark, str(tmp_path))
    with stopped_at(Study, "refuse_download"):
        retract_download(study, "b5")
    retract_download(study, "b1")
    assert_matches_full_reload(
        study, [row for row in rows if row["batch_folder"] != "b1"]
    )

    study = Study(spark, str(tmp_path))
    retract_download(study, "b2")
    assert (
        merge_download(study, make_readings_df(spark, rows))
        .where("outcome != 'kept'")
        .isEmpty()
    )
    assert retract_download(study, "b1").isEmpty()
    assert study.retracted_downloads == ["b1", "b2"]
    assert study.read("spare_copies").isEmpty()
    assert_matches_full_reload(
        study, [row for row in rows if row["batch_folder"] == "b5"]
    )


def test_retracted_duplicate_is_not_restored(spark, tmp_path):
    study = Study(spark, str(tmp_path))
    for batch_number in (3, 1, 2):
        reading = make_reading(
            HEART_RATE, 0, batch_number, batch_folder=f"b{batch_number}"
        )
        merge_download(study, make_readings_df(spark, [reading]))
    assert retract_download(study, "b2").isEmpty()
    assert collect_sorted_rows(retract_download(study, "b1"), "outcome") == [
        ("restored",)
    ]
    assert collect_sorted_rows(study.observations.read(), "beats_per_minute") == [(3,)]


def test_refresh_reads_only_required_days_and_recovers_from_interruption(
    spark, study, monkeypatch
):
    merge_download(study, make_readings_df(spark, []), ["daily_beats"])
    with stopped_at(refresh, "daily_beats"):
        merge_download(study, make_readings_df(spark, LATE_READINGS))

    def spy_daily_beats(df, sensor):
        assert collect_sorted_rows(df, "min(bbi)") == [(800,)]
        return daily_beats(df, sensor)

    monkeypatch.setattr(refresh, "daily_beats", spy_daily_beats)
    merge_download(study, make_readings_df(spark, LATE_READINGS))
    days = collect_sorted_rows(study.read("daily_beats"), "date", WEAR_MINUTES)
    assert [wear_minutes for _, wear_minutes in days] == [5, 3, 5, 0]


def test_late_arriving_rows_rescore_one_night_and_read_one_bucket(
    spark, tmp_path, monkeypatch
):
    rows = [
        row
        for participant in "abcdefgh"
        for month in (1, 2, 3)
        for row in make_resting_readings(
            f"2024-0{month}-06 22:00", [5] * 70, participant
        )
    ]
    late_rows = make_resting_readings(
        "2024-02-06 22:25", [99] * 20, "c", batch_folder="b1"
    )
    rows = [{**row, "source_line": line} for line, row in enumerate(late_rows + rows)]
    study = Study(spark, str(tmp_path), buckets=8, with_times=True)
    input_files = set()
    apply_download(
        study, make_readings_df(spark, rows[len(late_rows) :]), STORED_SUMMARIES
    )

    def spy_read(table, partitions=None, original_read=KeyedTable.read):
        df = original_read(table, partitions)
        input_files.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", spy_read)
        apply_download(study, make_readings_df(spark, rows[: len(late_rows)]), ())
    partitions = {path: int(path.split("=")[1].split("/")[0]) for path in input_files}
    assert len({partition_id % 8 for partition_id in partitions.values()}) == 1
    assert (
        len({partitions[path] for path in input_files if "/observations/" in path}) == 1
    )
    n_periods = dict(
        study.read("period_summary").groupBy(PARTICIPANT).count().collect()
    )
    assert n_periods.pop("c") == 7 and set(n_periods.values()) == {5}
    assert_matches_full_reload(study, rows)


def test_apply_download_removes_stale_days_and_periods(spark, tmp_path):
    study = Study(spark, str(tmp_path))
    initial_rows = make_series(HEART_RATE, "2024-01-01 10:00", [60] * 20 + [None] * 20)
    apply_download(study, make_readings_df(spark, initial_rows))
    assert study.read("period_summary").count() == 2
    null_rows = make_series(
        HEART_RATE, "2024-01-01 10:00", [None] * 20, batch_folder="b1"
    )
    apply_download(study, make_readings_df(spark, null_rows))
    assert study.read("daily_all").count() == 0
    assert collect_sorted_rows(study.read("period_summary"), "state") == [("nonwear",)]


def test_unknown_summary_raises_before_merge(spark, study):
    with pytest.raises(ValueError, match="weekly"):
        apply_download(study, make_readings_df(spark, LATE_READINGS), ["weekly"])
    assert study.observations.read().count() == len(INITIAL_READINGS)
