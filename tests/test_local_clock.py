"""Test local-time tables across DST and time zone changes against hand-computed results."""

import random
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from pulsegrid.operators import daily, sleep
from pulsegrid.operators.minutes import (
    GridRule,
    minute_signals,
    build_minute_table,
    pack_nights,
)
from pulsegrid.queries.inputs import load_observations
from tests.builders import (
    HEART_RATE,
    STEP,
    epoch_ms,
    make_reading,
    make_readings_df,
    make_resting_readings,
    collect_sorted_rows,
)
from tests.compare import assert_same

NEW_YORK = "America/New_York"
CHICAGO = "America/Chicago"
# DST ends in New York that night, so the 01:00 hour occurs twice.
DST_CHANGE_READINGS = make_resting_readings(
    "2024-11-03 05:00", [10] * 120, "autumn", timezone=NEW_YORK
)
# 19:50 to 20:30 in New York, immediately followed by 19:30 to 20:25 in Chicago.
TRAVEL_READINGS = [
    *make_resting_readings(
        "2024-01-02 00:50", [10] * 40, "traveller", timezone=NEW_YORK
    ),
    *make_resting_readings(
        "2024-01-02 01:30", [10] * 55, "traveller", timezone=CHICAGO
    ),
]


def test_hourly_steps_are_grouped_by_local_hour(spark):
    rows = [
        make_reading(STEP, epoch_ms("2024-11-03 04:30", 60 * n), 60, timezone=NEW_YORK)
        for n in range(3)
    ]
    hourly_df = daily.hourly_steps(make_readings_df(spark, rows), "local")
    assert collect_sorted_rows(
        hourly_df, "string(hour_start)", "hourly_steps", "over_100_flag"
    ) == [
        ("2024-11-03 00:00:00", 60, 0),
        ("2024-11-03 01:00:00", 120, 1),
    ]


def test_outlier_timestamp_adds_only_adjacent_nights(spark):
    observations_df = make_readings_df(
        spark, [*TRAVEL_READINGS, make_reading(HEART_RATE, 0, 60, "traveller")]
    )
    assert (
        sleep.score_observed_nights(
            build_minute_table(observations_df, clock="local")
        ).count()
        <= 6
    )


def test_empty_minutes_stay_packed_in_local_time(spark):
    rows = [
        make_reading(
            HEART_RATE, epoch_ms(f"2024-11-0{day} 12:00"), 60, timezone=NEW_YORK
        )
        for day in (1, 9)
    ]
    nights_df = pack_nights(
        build_minute_table(make_readings_df(spark, rows), clock="local")
    )
    ((n_minutes, n_entries),) = collect_sorted_rows(
        nights_df, "sum(length(wear))", "sum(size(observed))"
    )
    assert n_minutes == 8 * 1440 + 1 and n_entries < 25


@pytest.mark.parametrize(
    ("start", "zones", "night_start_hour"),
    [
        (
            "2024-03-08",
            [NEW_YORK, CHICAGO, "Pacific/Kiritimati", "Pacific/Pago_Pago"],
            20,
        ),
        # Clocks go back at midnight in Santiago, and by 30 minutes on Lord Howe.
        ("2024-04-05", ["America/Santiago", "Australia/Lord_Howe"], 24),
        # This zone skipped an entire calendar day.
        ("2011-12-28", ["Pacific/Apia"], 20),
        # This zone was 44 minutes and 30 seconds behind UTC.
        ("1972-01-05", ["Africa/Monrovia"], 23),
    ],
)
def test_monitoring_date_uses_local_time_of_each_minute(
    spark, start, zones, night_start_hour
):
    rng = random.Random(0)
    rule = GridRule(5, 0.5, night_start_hour)
    rows = []
    expected = []
    for participant in "abcd":
        zone_by_minute = {
            minute: rng.choice([*zones, None]) for minute in rng.sample(range(7000), 6)
        }
        rows += [
            make_reading(
                HEART_RATE,
                epoch_ms(start, n),
                60,
                participant,
                timezone=zone_by_minute[n],
            )
            for n in zone_by_minute
        ]
        zone = None
        for minute in range(min(zone_by_minute), max(zone_by_minute) + 1):
            zone = zone_by_minute.get(minute) or zone
            ms = epoch_ms(start, minute)
            local_time = datetime.fromtimestamp(ms / 1000, ZoneInfo(zone or "UTC"))
            monitoring_date = (
                local_time + timedelta(hours=24 - night_start_hour)
            ).date()
            expected.append(
                (
                    participant,
                    ms,
                    zone or "UTC_fallback",
                    monitoring_date,
                    minute in zone_by_minute,
                )
            )
    grid_df = minute_signals(
        build_minute_table(make_readings_df(spark, rows), clock="local"), rule
    )
    columns = "unix_millis(minute_ts)", "timezone_used", "monitoring_date", "wear_raw"
    assert collect_sorted_rows(grid_df, "participant_id", *columns) == expected


def test_local_daily_features_match_utc_when_all_zones_are_utc(spark, awkward_study):
    observations_df = load_observations(spark, awkward_study).withColumn(
        "timezone", lit("UTC")
    )
    assert_same(
        daily.daily_features(observations_df, "local"),
        daily.daily_features(observations_df),
    )
