"""Test detection of stored rows that differ from a full reload, and repair of summary tables."""

import pytest
from pyspark.sql.functions import expr

from pulsegrid.cli import main
from pulsegrid.errors import InvalidInputError
from pulsegrid.plans.audit import find_violations, repair_summaries
from pulsegrid.plans.downloads import apply_download
from pulsegrid.plans.study import Study
from pulsegrid.schema import PARTICIPANT, TIME
from pulsegrid.session import materialize
from tests.builders import (
    HEART_RATE,
    make_reading,
    make_readings_df,
    make_resting_readings,
    collect_sorted_rows,
)

# These tests simulate corruption by writing directly to the tables, bypassing the jobs.


def test_detects_and_repairs_corrupted_summaries(spark, tmp_path):
    rows = [
        row
        for participant in "pqrs"
        for row in make_resting_readings("2024-01-01 22:00", [5] * 30, participant)
    ]
    study = Study(spark, str(tmp_path))
    apply_download(
        study, make_readings_df(spark, [*rows, make_reading(HEART_RATE, None, 61, "s")])
    )
    daily_df = study.read("daily_all")
    runs_df = study.read("state_runs")
    renamed_participant = expr(f"if({PARTICIPANT} = 'p', 'x', {PARTICIPANT})")
    perturbed_hr = expr(f"hr_mean_24hr + if({PARTICIPANT} = 'q', 0.01, 1e-12)")
    corrupted_df = daily_df.withColumns(
        {PARTICIPANT: renamed_participant, "hr_mean_24hr": perturbed_hr}
    )
    study.table("daily_all").rewrite(corrupted_df)
    study.table("state_runs").rewrite(runs_df.where(f"{PARTICIPANT} != 'r'"))

    violations_df = materialize(find_violations(study), "faults")
    assert collect_sorted_rows(violations_df, "table_name", PARTICIPANT, "fault") == [
        ("daily_all", "p", "missing"),
        ("daily_all", "q", "stale"),
        ("daily_all", "x", "surplus"),
        ("state_runs", "r", "missing"),
    ]
    repair_summaries(study, violations_df)
    assert find_violations(study).collect() == []


def test_detects_invalid_observations_and_spare_copies(spark, tmp_path):
    study = Study(spark, str(tmp_path))
    rows = [
        make_reading(HEART_RATE, 0, 60),
        make_reading(HEART_RATE, 1, 60, batch_folder="b6"),
    ]
    apply_download(
        study,
        make_readings_df(spark, [*rows, make_reading(HEART_RATE, 2, 60, "q")]),
        (),
    )
    study.refuse_download("b6")
    study.table("withdrawn_participants").append(
        spark.sql(f"SELECT 'q' AS {PARTICIPANT}")
    )
    study.observations.append(
        make_readings_df(spark, [make_reading(HEART_RATE, 3, 60)] * 2)
    )
    duplicates = [
        make_reading(HEART_RATE, 0, 61, batch_folder=name) for name in ("b1", "b9")
    ]
    study.table("spare_copies").append(
        make_readings_df(spark, [*duplicates, make_reading(HEART_RATE, 4, 61)])
    )
    assert collect_sorted_rows(
        find_violations(study), f"get_json_object(key, '$.{TIME}')", "fault"
    ) == [
        ("0", "passed over"),
        ("1", "retracted"),
        ("2", "withdrawn"),
        ("3", "repeated"),
        ("4", "orphaned"),
    ]


def test_verify_command_fails_until_store_is_repaired(spark, tmp_path):
    study = Study(spark, str(tmp_path / "store"))
    apply_download(
        study,
        make_readings_df(spark, [make_reading(HEART_RATE, 0, 60)]),
        ["daily_all_simple"],
    )
    study.table("daily_all_simple").rewrite(study.read("daily_all_simple").limit(0))
    command = ["verify", f"--store={tmp_path / 'store'}", f"--out={tmp_path / 'audit'}"]
    with pytest.raises(SystemExit, match="daily_all_simple"):
        main(command)
    main([*command, "--repair"])
    assert collect_sorted_rows(study.read("daily_all_simple"), "hr_mean_24hr") == [
        (60,)
    ]


def test_rejects_store_without_observations(spark, tmp_path):
    with pytest.raises(InvalidInputError):
        find_violations(Study(spark, str(tmp_path)))
