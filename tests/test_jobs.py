"""Test batch job outputs, input validation and resuming after a failure."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from pulsegrid.cli import main
from pulsegrid.errors import InvalidInputError
from pulsegrid.operators.daily import daily_hr, daily_hr_simple
from pulsegrid.plans.daily import combine_stored_tables
from pulsegrid.plans.reports import write_daily_report
from pulsegrid.plans.stages import Stage, StagedRun
from pulsegrid.queries.definitions import render_definition_sql
from pulsegrid.schema import PARTICIPANT
from pulsegrid.sources.tables import (
    read_sensor,
    read_table,
    write_by_sensor,
    write_table,
)
from tests.builders import (
    BEAT,
    HEART_RATE,
    make_reading,
    make_readings_df,
    collect_sorted_rows,
)
from tests.compare import assert_same, data_folder, run_sql


def stored(folder, name):
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def list_table_names(folder):
    return {path.stem for path in folder.glob("*.parquet")}


def test_query_command_output_matches_sql_definition(spark, tmp_path):
    data_path = data_folder("sf0.01")
    main(["query", "daily_all", "--data", data_path, "--out", str(tmp_path)])
    result_df = read_table(spark, str(tmp_path), "daily_all_result")
    assert_same(result_df, run_sql(render_definition_sql("daily_all"), data_path))


def test_combine_uses_existing_tables_and_reports_duplicate_days(spark, tmp_path):
    folder = str(tmp_path)
    daily_hr_df = daily_hr(make_readings_df(spark, [make_reading(HEART_RATE, 0, 60)]))
    write_table(daily_hr_df.union(daily_hr_df), folder, "daily_hr")
    assert combine_stored_tables(spark, folder).columns == daily_hr_df.columns
    assert [row["n_rows"] for row in stored(tmp_path, "repeated_days")] == [2]


def test_daily_report_skips_missing_columns(spark, tmp_path):
    folder = str(tmp_path)
    daily_hr_df = daily_hr_simple(
        make_readings_df(spark, [make_reading(HEART_RATE, 0, 60)])
    )
    write_table(daily_hr_df, folder, "daily_all_simple")
    report = write_daily_report(spark, folder, f"{folder}/report")
    assert collect_sorted_rows(report["missingness"], "variable") == [("hr_mean_24hr",)]
    assert collect_sorted_rows(report["participant_histograms"], "variable") == [
        ("median_hr",),
        ("n_days",),
    ]


def test_read_sensor_reads_only_matching_partition(spark, tmp_path):
    folder = str(tmp_path)
    write_by_sensor(make_readings_df(spark, [make_reading(BEAT, 0, 800)]), folder)
    readings_df = make_readings_df(
        spark,
        [make_reading(name, 0, 60) for name in ("pulse ox", "pulse-ox", HEART_RATE)],
    )
    write_by_sensor(readings_df, folder)

    pulse_ox_df = read_sensor(spark, folder, "pulse-ox")
    assert_same(pulse_ox_df, readings_df.where("data_type LIKE 'pulse%'"))
    assert all("slug=pulse_ox/" in path for path in pulse_ox_df.inputFiles())
    assert read_sensor(spark, folder, BEAT, required=False).count() == 0
    with pytest.raises(InvalidInputError):
        read_sensor(spark, folder, BEAT)


def test_staged_run_resumes_from_failed_stage(spark, tmp_path):
    stages = [
        Stage(
            "first",
            lambda: spark.range(9).selectExpr(f"string(id DIV 3) AS {PARTICIPANT}"),
        ),
        Stage("second", lambda first: first.distinct(), ["first"]),
        Stage("third", lambda first, second: first.union(second), ["first", "second"]),
    ]
    failing_stage = replace(
        stages[1], build=lambda first: first.select(raise_error("x").cast("int"))
    )
    with pytest.raises(PySparkException):
        StagedRun(spark, str(tmp_path)).attempt([stages[0], failing_stage, stages[2]])

    run = StagedRun(spark, str(tmp_path))
    with pytest.raises(InvalidInputError):
        run.read("second")
    run.attempt(stages)
    assert collect_sorted_rows(run.report(), "*") == [
        ("first", 1, 1, 9, 3),
        ("second", 2, 2, 3, 3),
        ("third", 3, 2, 12, 3),
    ]
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    StagedRun(spark, str(tmp_path)).attempt(stages)
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes
