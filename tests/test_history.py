"""Test daily version history against hand-computed results and SQL snapshots, and check its cost."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, timestamp_seconds

from pulsegrid.operators import history
from pulsegrid.operators.daily import daily_features
from pulsegrid.operators.sequences import join_ranges
from pulsegrid.schema import WEAR_MINUTES
from pulsegrid.session import materialize
from tests.builders import (
    BEAT,
    epoch_ms,
    make_reading,
    make_readings_df,
    collect_sorted_rows,
)
from tests.compare import assert_same
from tests.test_refresh import INITIAL_READINGS, LATE_READINGS


def make_download_log(names):
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        start + timedelta(seconds=offset) for offset, _ in enumerate(names, 1)
    ]
    return pa.table({"batch_folder": names, "downloaded_at": timestamps})


def test_late_arriving_beat_creates_new_version_of_previous_day(spark):
    downloads_df = spark.createDataFrame(make_download_log(["b5", "b9", "b1"]))
    readings_df = make_readings_df(spark, INITIAL_READINGS + LATE_READINGS)
    history_df = materialize(
        history.daily_history([readings_df], downloads_df), "history"
    )
    columns = (
        "string(date)",
        "version",
        "batch_folder",
        "unix_seconds(valid_to)",
        WEAR_MINUTES,
    )
    assert collect_sorted_rows(history_df, *columns) == [
        ("2024-01-01", 1, "b5", None, 5),
        ("2024-02-01", 1, "b5", 2, 5),
        ("2024-02-01", 2, "b9", None, 3),
        ("2024-02-02", 1, "b9", None, 5),
        ("2024-04-01", 1, "b5", None, 0),
    ]
    snapshot_df = history.daily_as_of(history_df, timestamp_seconds(lit(1)))
    assert_same(
        snapshot_df,
        daily_features(make_readings_df(spark, INITIAL_READINGS)).select(
            snapshot_df.columns
        ),
    )


def test_downloads_add_no_rows_for_unchanged_days(spark, monkeypatch):
    batch_names = [f"b{week:03}" for week in range(260)]
    rows = [
        make_reading(
            BEAT,
            epoch_ms("2020-01-01 12:00", 1440 * day),
            800,
            batch_folder=batch_names[day // 7],
        )
        for day in range(7 * len(batch_names))
    ]
    row_counts = []

    def spy_day_states(*args, day_states=history.day_states):
        states_df = day_states(*args)
        row_counts.append(states_df.count())
        return states_df

    monkeypatch.setattr(history, "day_states", spy_day_states)
    downloads_df = spark.createDataFrame(make_download_log(batch_names))
    history_df = history.daily_history([make_readings_df(spark, rows)], downloads_df)
    # The last day of each week gains wear time when the next week's batch arrives.
    assert row_counts == [history_df.count()] == [len(rows) + len(batch_names) - 1]


def test_join_ranges_splits_ranges_at_value_changes(spark):
    ranges = [(None, 1, 4, "a"), (None, 7, 9, "b"), ("other", 2, 3, "c")]
    changes = [
        (None, 3, 30),
        (None, 5, 50),
        (None, 9, None),
        (None, 12, 120),
        ("alone", 1, 10),
    ]
    joined_df = join_ranges(
        spark.createDataFrame(ranges, "key string, since int, until int, name string"),
        spark.createDataFrame(changes, "key string, since int, value int"),
        ["key"],
    )
    assert collect_sorted_rows(joined_df, "name", "since", "until", "value") == [
        ("a", 1, 2, None),
        ("a", 3, 4, 30),
        ("b", 7, 8, 50),
        ("b", 9, 9, None),
        ("c", 2, 3, None),
    ]
