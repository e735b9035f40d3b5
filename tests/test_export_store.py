"""Test syncing a store with exports across loads, retractions, schema evolution and compaction."""

import pytest

from pulsegrid.cli import main
from pulsegrid.plans.study import Study
from tests.builders import HEADER, collect_sorted_rows, write_export_files


def make_heart_rate_csv(*records, columns="beatsPerMinute"):
    """Build a synthetic CSV export with one row per (timestamp, *fields) tuple."""
    rows = (f"UTC,{ms},,watch,{','.join(map(str, fields))}" for ms, *fields in records)
    return "\n".join([f"{HEADER},{columns}", *rows])


def test_commands_maintain_daily_table_using_sensor_prefix_from_load(
    spark, tmp_path, capsys
):
    files = {
        f"b{n}/p/acme-device-heart-rate/a.csv": make_heart_rate_csv((0, 60 + n))
        for n in (1, 2)
    }
    raw_path = write_export_files(tmp_path / "raw", files)
    store_path = str(tmp_path / "store")
    main(
        [
            "update",
            f"--raw={raw_path}",
            f"--store={store_path}",
            "--prefix=acme-",
            "--summaries=daily_all",
        ]
    )
    main(["retract", f"--store={store_path}", "b1"])
    main(["compact", f"--store={store_path}"])
    study = Study(spark, store_path)
    assert collect_sorted_rows(study.read("daily_all"), "hr_mean_24hr") == [(62,)]
    assert capsys.readouterr().out.split() == study.superseded_folders() != []
