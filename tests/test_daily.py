"""Test daily summaries and report tables against hand-computed results."""

from datetime import date

import pytest

from pulsegrid.operators import beats, daily, reports
from pulsegrid.schema import PARTICIPANT, WEAR_MINUTES
from pulsegrid.sensors import Sensors
from tests.builders import (
    BEAT,
    ENHANCED_BEAT,
    HEART_RATE,
    STEP,
    STRESS,
    epoch_ms,
    make_reading,
    make_readings_df,
    make_series,
    collect_sorted_rows,
)

STRESS_LEVELS = [-2, -1, 0, 1, 25, 26, 50, 51, 75, 76, 100, 101, None]
HEART_RATES = [19, 20, 60, 250, 251, None]
BEAT_INTERVALS = [800, 850, 2500, None, 790, 299, 900]


@pytest.mark.parametrize(
    ("summarise", "data_type", "values", "expected"),
    [
        (beats.daily_hrv, BEAT, BEAT_INTERVALS, (4, 3, 50.662281, 77.888810, 2, 2 / 3)),
        (beats.daily_hrv, BEAT, [1000], (1, 0, None, None, 0, None)),
        (beats.daily_hrv, BEAT, [300, 2000], (2, 1, 1202.081528, 1700, 1, 1)),
        (
            daily.daily_stress,
            STRESS,
            STRESS_LEVELS,
            (8, 50.5, 1, 100, 32.518127, 25, 25, 25, 25),
        ),
        (daily.daily_stress, STRESS, [25.5], (1, 25.5, 25.5, 25.5, None, 0, 0, 0, 0)),
        (daily.daily_stress_simple, STRESS, STRESS_LEVELS, (41.833333, 101, 12)),
        (daily.daily_hr, HEART_RATE, HEART_RATES, (3, 110, 20, 250, 122.882057)),
        (daily.daily_hr_simple, HEART_RATE, HEART_RATES, (120, 19, 251, 5)),
        (
            daily.daily_bbi_check,
            ENHANCED_BEAT,
            [800, 900, 2500, None],
            (4, 3, 1400, 953.939201),
        ),
        (daily.daily_steps_simple, STEP, [None], (0, None, 1)),
    ],
)
def test_single_day_summary(spark, summarise, data_type, values, expected):
    (summary,) = summarise(
        make_readings_df(spark, make_series(data_type, "2024-01-01", values))
    ).collect()
    assert summary[:2] == ("p", date(2024, 1, 1))
    assert summary[2:] == pytest.approx(expected)


def test_wear_time_is_capped_and_attributed_to_gap_start_date(spark):
    intervals = {0: 800, 1: None, 3: 800, 19: 800, 21: 800}
    rows = [
        make_reading(BEAT, epoch_ms("2024-01-01 23:40", minute), bbi)
        for minute, bbi in intervals.items()
    ]
    adherence_df = beats.daily_adherence(make_readings_df(spark, rows))
    assert collect_sorted_rows(adherence_df, "day(date)", WEAR_MINUTES) == [
        (1, 8),
        (2, 0),
    ]


def test_step_statistics_use_observed_hours_only(spark):
    counts = {10: (40, 40), 50: (60, 100), 65: (101, 201), 180: (None, None)}
    rows = [
        make_reading(
            STEP, epoch_ms("2024-01-01 08:00", minute), steps, total_steps=total
        )
        for minute, (steps, total) in counts.items()
    ]
    (summary,) = daily.daily_steps(make_readings_df(spark, rows)).collect()
    assert summary[2:] == pytest.approx(
        (201, 201, 4, 0, 101, 67, 58.025856, 100 / 3, 3)
    )


def test_valid_day_requires_at_least_1008_wear_minutes(spark):
    rows = make_series(BEAT, "2024-01-01", [800] * 1009, "a") + make_series(
        BEAT, "2024-01-01", [800] * 1008
    )
    valid_days_df = reports.count_valid_days(
        beats.daily_adherence(make_readings_df(spark, rows))
    )
    assert collect_sorted_rows(valid_days_df, PARTICIPANT, "n_valid_days") == [
        ("a", 1),
        ("p", 0),
    ]


def test_daily_features_support_custom_sensor_prefix(spark):
    rows = [
        make_reading("o'x-device-heart-rate", 0, 60),
        make_reading(HEART_RATE, 1, 90),
    ]
    features_df = daily.daily_features(
        make_readings_df(spark, rows), sensors=Sensors.with_prefix("o'x-")
    )
    assert collect_sorted_rows(features_df, "hr_mean_24hr", "n_stress") == [(60, None)]


def test_histogram_bins_are_closed_on_the_right(spark):
    samples = [
        *(("x", value) for value in (0.0, 2.5, 3.0, 10.0)),
        ("same", 4.0),
        ("none", None),
    ]
    values_df = spark.createDataFrame(samples, "variable string, value double")
    assert collect_sorted_rows(reports.histogram(values_df, 1), "*")[1] == (
        "x",
        0,
        0,
        10,
        4,
    )
    assert collect_sorted_rows(reports.histogram(values_df, 3), "*") == [
        ("same", 0, 4, 4, 1),
        ("x", 0, -2.5, 2.5, 2),
        ("x", 1, 2.5, 7.5, 1),
        ("x", 2, 7.5, 12.5, 1),
    ]


def test_reports_return_one_row_per_variable_for_empty_input(spark):
    empty_df = make_readings_df(spark, [])
    missingness_df = reports.missingness(daily.daily_simple(empty_df))
    assert (
        collect_sorted_rows(missingness_df, "n_nonmissing", "n_missing", "pct_missing")
        == [(0, 0, None)] * 4
    )
    stats_df = reports.describe_features(daily.daily_features(empty_df))
    assert collect_sorted_rows(stats_df, "n_present", "median") == [(0, None)] * 31
