"""Tests for sleep scoring against hand-calculated results."""

import pytest

from pulsegrid.operators import sleep
from pulsegrid.operators.minutes import GridRule, build_minute_table, pack_nights
from tests.builders import (
    HEART_RATE,
    MOVEMENT,
    epoch_ms,
    make_reading,
    make_readings_df,
    make_series,
    collect_sorted_rows,
)

START = "2024-01-01 22:00"


def make_night_readings():
    """Build two hours of readings with 10- and 11-minute sleep gaps, a 19-minute run and non-wear."""
    still_minutes = {*range(10, 25), *range(35, 50), *range(61, 80)}
    rows = []
    for minute in (*range(90), *range(110, 120)):
        rows.append(make_reading(HEART_RATE, epoch_ms(START, minute), 60))
        rows.append(
            make_reading(
                MOVEMENT,
                epoch_ms(START, minute),
                10 if minute in still_minutes else 100,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("rule", "grid", "expected"),
    [
        (sleep.SleepRule(min_run=19), GridRule(), [(2, "sleep", 59), (2, "wake", 41)]),
        # The window frame is truncated at 23:00, which adds that minute to the 19-minute run.
        (
            sleep.SleepRule(),
            GridRule(night_start_hour=23),
            [(1, "wake", 60), (2, "sleep", 20), (2, "wake", 20)],
        ),
    ],
)
def test_thresholds_and_night_window_are_configurable(spark, rule, grid, expected):
    nights_df = sleep.score_observed_nights(
        build_minute_table(make_readings_df(spark, make_night_readings())), rule, grid
    )
    summary_df = sleep.daily_state_summary(nights_df)
    assert (
        collect_sorted_rows(
            summary_df, "day(monitoring_date)", "state", "total_minutes"
        )
        == expected
    )


def test_outlier_timestamp_adds_only_one_observed_night(spark):
    rows = [
        *make_night_readings(),
        make_reading(HEART_RATE, epoch_ms("0001-06-01"), 60),
    ]
    assert (
        sleep.score_observed_nights(
            build_minute_table(make_readings_df(spark, rows))
        ).count()
        == 2
    )


@pytest.mark.parametrize("clock", ["utc", "local"])
def test_multi_decade_gap_yields_one_nonwear_period_from_few_runs(spark, clock):
    rows = [*make_night_readings(), make_reading(HEART_RATE, 0, 80)]
    minutes_df = build_minute_table(make_readings_df(spark, rows), clock=clock)
    runs_df = sleep.state_runs(sleep.score_observed_nights(minutes_df))
    assert runs_df.count() < 12
    columns = "period_id", "state", "string(monitoring_date)", "n_minutes", "hr_mean"
    assert collect_sorted_rows(sleep.period_summary(runs_df), *columns)[:2] == [
        (1, "nonwear", "1970-01-01", epoch_ms(START) // 60_000, 80),
        (2, "wake", "2024-01-02", 10, 60),
    ]


def test_gap_starting_at_night_boundary_is_separate_period(spark):
    rows = make_series(HEART_RATE, "2024-01-01 19:58", [60] * 2) + make_series(
        HEART_RATE, "2024-01-09 20:00", [60]
    )
    minutes_df = build_minute_table(make_readings_df(spark, rows))
    nights_df = sleep.score_and_number_nights(
        minutes_df, grid=GridRule(0), skip_empty=True
    )
    assert nights_df.count() == 2
    assert collect_sorted_rows(sleep.minute_states(nights_df), "period_id") == [
        (1,),
        (1,),
        (3,),
    ]
    periods_df = sleep.period_summary(sleep.state_runs(nights_df))
    assert collect_sorted_rows(
        periods_df, "period_id", "state", "day(monitoring_date)", "n_minutes"
    ) == [
        (1, "wake", 1, 2),
        (2, "nonwear", 2, 8 * 1440),
        (3, "wake", 10, 1),
    ]


@pytest.mark.parametrize("skip_empty", [False, True])
def test_smoothing_does_not_add_night_after_last_reading(spark, skip_empty):
    minutes_df = build_minute_table(
        make_readings_df(spark, make_series(HEART_RATE, "2024-01-01 19:57", [60] * 3))
    )
    assert collect_sorted_rows(
        pack_nights(minutes_df, skip_empty=skip_empty), "wear"
    ) == [("111",)]


def test_rejects_night_window_spanning_full_day():
    with pytest.raises(ValueError, match="night"):
        GridRule(night_start_hour=12, night_end_hour=12)
