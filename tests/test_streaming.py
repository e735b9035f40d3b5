"""Tests that streaming output matches a full batch run across restarts and micro-batch replays."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pulsegrid.operators.beats import daily_beats
from pulsegrid.operators.clean import dedupe_observations
from pulsegrid.operators.daily import daily_simple
from pulsegrid.operators.episodes import wear_sessions, wear_spans
from pulsegrid.operators.minutes import build_minute_table
from pulsegrid.operators.sleep import daily_state_summary, score_observed_nights
from tests.builders import (
    BEAT,
    HEART_RATE,
    MOVEMENT,
    STRESS,
    epoch_ms,
    make_reading,
    make_readings_df,
    make_series,
    collect_sorted_rows,
)

MICRO_BATCHES = [
    [
        *make_series(HEART_RATE, "2024-01-03 22:00", [60] * 40),
        *(
            make_reading(BEAT, epoch_ms("2024-01-03 23:56", minute), 800)
            for minute in (0, 10, 30)
        ),
        make_reading(STRESS, epoch_ms("2024-03-01 12:00"), 40),
        make_reading(BEAT, None, 700),
        # Counts as worn up to 20:00 only while this participant has no later readings.
        *make_series(HEART_RATE, "2024-01-01 19:00", [None] * 56 + [60] * 4, "q"),
    ],
    [
        *make_series(MOVEMENT, "2024-01-03 22:00", [5] * 40, timezone="UTC"),
        *[make_reading(BEAT, epoch_ms("2024-01-04 00:01"), 900)] * 2,
        make_reading(STRESS, epoch_ms("2024-03-01 12:00"), None, batch_folder="b1"),
        make_reading(BEAT, None, 750, batch_folder="b1"),
        make_reading(HEART_RATE, epoch_ms("2024-02-01 12:00"), 60, "q"),
        make_reading(HEART_RATE, epoch_ms("2019-01-01 12:00"), 60),
    ],
]


def crash_before_batch_commit(table):
    """Patch the table to fail after applying a batch but before Spark commits it."""
    original_apply = table.apply

    def apply_then_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise InterruptedError("planned stop")

    table.apply = apply_then_fail
    return table


def test_beats_exactly_five_minutes_apart_share_a_session_across_midnight(spark):
    sessions_df = wear_sessions(
        wear_spans(make_readings_df(spark, MICRO_BATCHES[0] + MICRO_BATCHES[1]))
    )
    assert collect_sorted_rows(sessions_df, "duration_min", "n_rows") == [
        (0, 1),
        (10, 4),
    ]


def wait_for_full_batch(query):
    """Block until a new micro-batch has both started and completed."""
    target_count = len(query.recentProgress) + 2
    deadline = time.monotonic() + 120
    while len(query.recentProgress) < target_count:
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline
