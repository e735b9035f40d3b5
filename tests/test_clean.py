"""Test type coercion, column names, time zones, deduplication and validation before cleaning."""

import math
from datetime import datetime

import pytest
from hypothesis import given, strategies

from pulsegrid.errors import InvalidInputError
from pulsegrid.functions.time import iana_zones
from pulsegrid.operators import clean, dedupe, quality
from pulsegrid.schema import DATA_TYPE, LOAD_ORDER, READING_KEY, TIME
from tests.builders import (
    HEART_RATE,
    STEP,
    STRESS,
    epoch_ms,
    make_reading,
    make_readings_df,
    collect_sorted_rows,
)


def test_local_time_requires_exact_iana_zone_name(spark):
    winter_ms = epoch_ms("2024-01-02 03:30:00.250")
    utc_time = datetime(2024, 1, 2, 3, 30, 0, 250_000)
    cases = [
        (
            winter_ms,
            "\tAmerica/New_York ",
            utc_time.replace(day=1, hour=22),
            "America/New_York",
        ),
        (winter_ms, "ROC", utc_time.replace(hour=11), "ROC"),
        (winter_ms, "UTC", utc_time, "UTC"),
        *(
            (winter_ms, zone, utc_time, "UTC_fallback")
            for zone in (None, "", "Mars/Base", "+02:00", "PST", "europe/london")
        ),
        (
            epoch_ms("2024-06-30 23:30"),
            "Europe/London",
            datetime(2024, 7, 1, 0, 30),
            "Europe/London",
        ),
        (
            epoch_ms("2024-10-27 00:30"),
            "Europe/London",
            datetime(2024, 10, 27, 1, 30),
            "Europe/London",
        ),
        (
            epoch_ms("2024-10-27 01:30"),
            "Europe/London",
            datetime(2024, 10, 27, 1, 30),
            "Europe/London",
        ),
        (None, "Europe/London", None, "Europe/London"),
    ]
    readings_df = make_readings_df(
        spark,
        [make_reading(HEART_RATE, ms, 60, timezone=zone) for ms, zone, *_ in cases],
    )
    actual = collect_sorted_rows(
        clean.add_local_time(readings_df), "source_line", "ts_local", "timezone_used"
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_spark_can_convert_to_every_accepted_zone(spark):
    readings_df = make_readings_df(
        spark, [make_reading(HEART_RATE, 0, 60, timezone=zone) for zone in iana_zones()]
    )
    actual = collect_sorted_rows(
        clean.add_local_time(readings_df), "timezone_used", "ts_local IS NOT NULL"
    )
    assert actual == [(zone, True) for zone in iana_zones()]


def test_cleaning_handles_string_values_missing_columns_and_invalid_names(spark):
    columns = [*READING_KEY, *LOAD_ORDER, "steps", "2nd pass (%)"]
    raw_values = ["7", "abc", "NaN", "1d", "1e999", " -2.5 "]
    rows = [
        ("p", STEP, f"1.7{i}e12", "b", "f", i, value, "x")
        for i, value in enumerate(raw_values)
    ]
    cleaned_df = clean.clean_observations(spark.createDataFrame(rows, columns))
    result = collect_sorted_rows(
        cleaned_df, TIME, "steps", "bbi", "timezone_used", "X2nd_pass____"
    )
    assert result[0] == (1_700_000_000_000, 7, None, "UTC_fallback", "x")
    assert [row[1] for row in result] == [7, None, None, None, None, -2.5]


@given(strategies.lists(strategies.text(alphabet="aA_2 .é", max_size=4), max_size=12))
def test_sanitize_names_returns_unique_identifiers_and_is_idempotent(names):
    sanitized = clean.sanitize_names(names)
    assert all(name.isidentifier() for name in sanitized)
    assert len({name.lower() for name in sanitized}) == len(names)
    assert clean.sanitize_names(sanitized) == sanitized


def test_sanitize_names_avoids_existing_and_reserved_names():
    names = clean.sanitize_names(
        ["total steps", "total_steps", "BBI"], reserved=["bbi"]
    )
    assert names == ["total_steps_2", "total_steps", "BBI_2"]


@pytest.mark.parametrize(
    "keep_first", [dedupe.first_copies, clean.dedupe_observations, dedupe.count_copies]
)
def test_deduplication_keeps_first_row_in_load_order_even_if_value_is_null(
    spark, keep_first
):
    rows = [
        make_reading(HEART_RATE, 1, 99, batch_folder="b2"),
        make_reading(HEART_RATE, 1, 60, batch_folder="b1"),
        make_reading(STRESS, 1, 5),
        make_reading(HEART_RATE, 2, 70, source_file="a.csv"),
        make_reading(HEART_RATE, 2, math.nan, source_file="B.csv"),
        make_reading(HEART_RATE, None, 51, source_line=10),
        make_reading(HEART_RATE, None, 50, source_line=9),
    ]
    deduplicated_df = keep_first(
        clean.coerce_readings(make_readings_df(spark, rows)).repartition(3)
    )
    assert collect_sorted_rows(
        deduplicated_df, DATA_TYPE, TIME, "beats_per_minute"
    ) == [
        (HEART_RATE, None, 50),
        (HEART_RATE, 1, 60),
        (HEART_RATE, 2, None),
        (STRESS, 1, None),
    ]


def test_invalid_readings_raise_and_fail_matching_validation_checks(spark):
    null_time_df = make_readings_df(spark, [make_reading(HEART_RATE, None, 60)])
    cases = [
        (null_time_df, "readable time", ["has_readable_time"]),
        (null_time_df.limit(0), "no rows", ["has_readable_time", "has_rows"]),
        (null_time_df.drop(TIME), TIME, ["has_readable_time", "has_time_column"]),
    ]
    for readings_df, error_pattern, expected_failures in cases:
        with pytest.raises(InvalidInputError, match=error_pattern):
            quality.require_valid_readings(readings_df)
        failed_checks_df = quality.validate_readings(readings_df).where(
            "fatal AND NOT passed"
        )
        assert [
            name for (name,) in collect_sorted_rows(failed_checks_df, "check_name")
        ] == expected_failures
