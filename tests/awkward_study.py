"""Synthetic study data with edge cases at the operators' partition boundaries."""

import math
import random
from datetime import datetime, timezone
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulsegrid.schema import MEASURES
from tests.builders import (
    BEAT,
    ENHANCED_BEAT,
    HEADER,
    HEART_RATE,
    MOVEMENT,
    STEP,
    STRESS,
    epoch_ms,
    make_reading,
    make_readings_table,
    make_series,
)

# These files are intentionally malformed.
EDGE_CASE_FILES = {
    "b1/P 1+x%25/wearable-device-step/plain.csv": (
        f'notes,"open quote\n\n{HEADER},steps,totalSteps\n'
        'UTC,1704103800000,x,"a, ""b""",40,40\n \t\nUTC,1.7041062e12,x,w, 60 ,"100"\n'
        f"{HEADER},steps,totalSteps\nUTC,1704107100000.9,,NA,NaN\n,1e99,x,w,1d,1e999,surplus\n"
    ),
    "b2/P 1+x%25/wearable-device-step/swapped.CSV": (
        f"\N{BYTE ORDER MARK}{HEADER},totalSteps,steps,steps\r\n"
        "UTC,1704103800000,x,w,99,98,97\r\nUTC,1704110400000,x,w,+7,.5,1\r\n"
    ),
    "b1/zoë/wearable-device-bbi/_returns.csv": (
        f"{HEADER},fit (%),fit [%],fit_____2,2nd,,BBI,bbi,source_line\r"
        'UTC,1704103800000,x,w,a,b,c,d,e,f,800,g\r\rUTC,1704103801000,x,w,,,,,,,"8,5"'
    ),
    "b1/q/wearable-device-heart-rate/line200.csv": (
        "\n" * 199 + f"{HEADER},beatsPerMinute\nUTC,1704103800000,x,w,61\n"
    ),
    "b1/q/wearable-device-heart-rate/line201.csv": "\n" * 200
    + f"{HEADER}\nUTC,1,x,w\n",
    "b1/q/wearable-device-stress/header_only.csv": f"{HEADER},stressLevel",
    "b1/q/wearable-device-stress/indented.csv": f" {HEADER},stressLevel\nUTC,1,x,w,5\n",
    "b1/q/wearable-device-stress/empty.csv": "",
    **dict.fromkeys(
        [
            "b1/q/wearable-device-stress/.hidden.csv",
            "b1/q/wearable-device-stress/notes.txt",
            "b1/q/wearable-device-stress/deeper/a.csv",
            "b1/q/Wearable-device-stress/a.csv",
            "b1/q/wearable-shallow.csv",
            ".b3/q/wearable-device-stress/a.csv",
            "stray.csv",
        ],
        f"{HEADER},stressLevel\nUTC,1,x,w,5\n",
    ),
}


def _generate_runs(
    rng: random.Random, levels: list, run_lengths: list[int], n_values: int
) -> list:
    values = []
    while len(values) < n_values:
        values += [rng.choice(levels)] * rng.choice(run_lengths)
    return values[:n_values]


def _generate_full_record(
    rng: random.Random, participant: str, start: str, timezones: list
) -> list[dict]:
    """Generate 60 hours of data for every sensor, with run lengths around the scoring thresholds."""
    n_minutes = 60 * 60
    run_lengths = [1, 2, 3, 5, 6, 10, 11, 19, 20, 45]
    has_data = _generate_runs(rng, [True] * 5 + [False], run_lengths, n_minutes)
    tz_by_minute = _generate_runs(rng, timezones, [1, 200, 700], n_minutes)
    signals = {
        HEART_RATE: _generate_runs(
            rng, [55, 60, 60.5, 70, 71, 80, 30, 251, None], run_lengths, n_minutes
        ),
        MOVEMENT: _generate_runs(
            rng, [0, 10, 25, 50, 51, 75, math.nan], run_lengths, n_minutes
        ),
        STEP: _generate_runs(rng, [0, 59, 60, 90, 90, None], [1, 2, 3, 9], n_minutes),
        STRESS: _generate_runs(
            rng, [-1, -2, 25.5, 75, 76, 90, 100], [1, 3, 14, 15], n_minutes
        ),
    }
    rows = []
    for minute in filter(has_data.__getitem__, range(n_minutes)):
        ms = epoch_ms(start, minute)
        tz_field = {"timezone": tz_by_minute[minute]}
        for data_type, values in signals.items():
            counter = (
                {"total_steps": minute % 500 * 60}
                if data_type == STEP and minute % 7
                else {}
            )
            rows.append(
                make_reading(
                    data_type, ms, values[minute], participant, **tz_field, **counter
                )
            )
        for offset in (-60, 1940):
            interval = rng.choice(
                [800, 850, 851] * 20 + [299, 300, 1000, 2000, math.inf]
            )
            rows.append(
                make_reading(BEAT, ms + offset, interval, participant, **tz_field)
            )
        rows.append(
            make_reading(
                ENHANCED_BEAT, ms + rng.choice([-211, -210, 90, 91]), 820, participant
            )
        )
    return rows


def _make_shared_beats(folders: list[str], start: str, count: int) -> list[dict]:
    return [
        row
        for folder in folders
        for row in make_series(BEAT, start, [700] * count, folder)
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    travel_timezones = [
        "Europe/London",
        "\tAsia/Kathmandu ",
        "Pacific/Kiritimati",
        "Pacific/Niue",
        "PST",
    ]
    rows = [
        *_generate_full_record(
            rng, "traveller", "2024-10-25 18:00", [*travel_timezones, None]
        ),
        *_generate_full_record(
            rng, "clock change", "2024-10-25 19:58", ["Europe/London"]
        ),
        *_generate_full_record(
            rng, "around 1970", "1969-12-30 21:00", ["America/New_York", ""]
        ),
        *make_series(
            HEART_RATE,
            "2024-10-26 19:00",
            list(islice(cycle([64, None]), 200)),
            "flicker",
        ),
        *make_series(HEART_RATE, "2024-10-26 00:00", [70.1] * 1440, "constant"),
        *make_series(STEP, "2024-10-26 00:00", [80] * 3000, "constant"),
        *make_series(STRESS, "2024-10-26 00:00", [88] * 3000, "constant"),
        *make_series(HEART_RATE, "2024-10-26 19:55", [60] * 5, "ends at eight"),
        make_reading(HEART_RATE, epoch_ms("2024-10-26 19:30"), None, "ends at eight"),
        make_reading(BEAT, epoch_ms("2024-10-01 23:59"), 800, "long pause"),
        make_reading(BEAT, epoch_ms("2024-10-26 23:58"), 800, "long pause"),
        *(
            make_reading(BEAT, epoch_ms("2024-10-27 00:00") + ms, 800 + ms, "tie")
            for ms in (-100, 100)
        ),
        make_reading(ENHANCED_BEAT, epoch_ms("2024-10-27 00:00"), 810, "tie"),
        make_reading(
            "wearable-app heart-rate", epoch_ms("2024-10-26 12:00"), 66, "Tie"
        ),
        *(
            make_reading(sensor, None, 50, "untimed")
            for sensor in (STEP, HEART_RATE, STRESS, BEAT) * 2
        ),
        *(
            make_reading(HEART_RATE, epoch_ms("2024-10-26 12:00"), 50 + i % 9, "stuck")
            for i in range(25_000)
        ),
        *_make_shared_beats(["chain d", "chain b"], "2024-09-01 10:00", 10),
        *_make_shared_beats(
            ["chain b", "chain c", "twin of c"], "2024-09-02 10:00", 12
        ),
        *_make_shared_beats(
            ["chain c", "twin of c", "chain a"], "2024-09-03 10:00", 10
        ),
        *_make_shared_beats(["chain a", "stranger"], "2024-09-04 10:00", 9),
        *(
            make_reading(
                BEAT, epoch_ms("2024-10-26 09:00") + 900 * i, 880 + i % 7, "burst"
            )
            for i in range(60)
        ),
    ]
    for row in rng.sample(rows[:50_000], 1500):
        nulled_measures = {name: None for name in MEASURES if rng.random() < 0.3}
        rows.append(
            {**row, **nulled_measures, "batch_folder": rng.choice(["b1", "b7", "b9"])}
        )
    return rows


def _generate_new_readings(rng: random.Random, initial_rows: list[dict]) -> list[dict]:
    duplicates = [
        {**row, "beats_per_minute": 99, "batch_folder": rng.choice(["b0", "b8"])}
        for row in rng.sample(initial_rows[:2000], 100)
    ]
    return [
        *duplicates,
        make_reading(BEAT, epoch_ms("2024-10-02 00:01"), 800, "long pause"),
        make_reading(BEAT, epoch_ms("2024-12-01 00:00"), None, "long pause"),
        make_reading(HEART_RATE, epoch_ms("2024-09-01 12:00"), 60, "chain b"),
        make_reading(
            HEART_RATE, epoch_ms("2024-10-26 12:00"), None, "stuck", batch_folder="b0"
        ),
        make_reading(HEART_RATE, None, 77, "untimed", batch_folder="b0"),
        make_reading(
            "wearable-breath",
            epoch_ms("2024-10-20 12:00"),
            None,
            "new",
            breaths_per_minute=14,
        ),
    ]


def _parse_utc_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_edge_case_study(folder: Path) -> str:
    """Write the study's five tables as Parquet and return the folder path."""
    rng = random.Random(7)
    initial_rows = _generate_readings(rng)
    diary_entries = [
        ("clock change", "2024-10-25 22:00:30", "2024-10-26 06:00:30"),
        ("clock change", "2024-10-25 22:00:30", "2024-10-26 06:00:30"),
        ("clock change", "2024-10-26 19:00", "2024-10-27 07:00"),
        ("traveller", "1924-10-26 22:00", "2124-10-27 06:00"),
        ("traveller", "2024-10-26 22:00:10", "2024-10-26 22:00:20"),
        ("traveller", "2024-10-27 06:00", "2024-10-26 22:00"),
        ("traveller", None, "2024-10-27 06:00"),
        ("long pause", "2024-10-10 22:00", "2024-10-11 06:00"),
        ("nobody", "2024-10-26 22:00", "2024-10-27 06:00"),
    ]
    downloads = {
        "b7": "2024-10-27",
        "b5": "2024-10-28",
        "b1": "2024-10-28",
        "unused": "2024-11-04",
    }
    tables = {
        "readings": make_readings_table(initial_rows),
        "new_readings": make_readings_table(
            _generate_new_readings(rng, initial_rows), "breaths_per_minute"
        ),
        "export_files": pa.Table.from_pylist(
            [
                {
                    "source_path": path,
                    "modified_at": _parse_utc_timestamp(f"{year}-01-01"),
                    "file_text": text,
                }
                for year, (path, text) in enumerate(EDGE_CASE_FILES.items(), start=2000)
            ]
        ),
        "downloads": pa.table(
            {
                "batch_folder": list(downloads),
                "downloaded_at": list(map(_parse_utc_timestamp, downloads.values())),
            }
        ),
        "sleep_diary": pa.Table.from_pylist(
            [
                {
                    "entry_id": entry_id,
                    "participant_id": participant,
                    "fell_asleep_at": _parse_utc_timestamp(start),
                    "woke_at": _parse_utc_timestamp(end),
                }
                for entry_id, (participant, start, end) in enumerate(diary_entries)
            ]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
