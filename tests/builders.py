"""Builders for small test inputs. All participants and values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schema import DATA_TYPE, MEASURES, PARTICIPANT, READING_COLUMNS, TIME

STEP = "wearable-device-step"
HEART_RATE = "wearable-device-heart-rate"
STRESS = "wearable-device-stress"
BEAT = "wearable-device-bbi"
ENHANCED_BEAT = "wearable-device-enhanced-bbi"
MOVEMENT = "wearable-device-zero-crossing"

HEADER = "timezone,unixTimestampInMs,isoDate,deviceType"

_MAIN_MEASURE = {
    STEP: "steps",
    HEART_RATE: "beats_per_minute",
    STRESS: "stress_level",
    BEAT: "bbi",
    ENHANCED_BEAT: "bbi",
    MOVEMENT: "zero_crossing_count",
}


def epoch_ms(timestamp: str, offset_minutes: float = 0) -> int:
    """Convert a UTC timestamp string to epoch milliseconds, adding ``offset_minutes``."""
    parsed = datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)
    return round(parsed.timestamp() * 1000 + offset_minutes * 60_000)


def make_reading(
    data_type: str,
    ms: int | None,
    value: float | None,
    participant: str = "p",
    **overrides,
) -> dict:
    """Build a reading with ``value`` as its sensor's main measure."""
    measure = _MAIN_MEASURE.get(data_type, "beats_per_minute")
    return {
        PARTICIPANT: participant,
        DATA_TYPE: data_type,
        TIME: ms,
        measure: value,
        **overrides,
    }


def make_series(
    data_type: str, start: str, values: Sequence, participant: str = "p", **overrides
) -> list[dict]:
    """Build one reading per value at one-minute intervals from ``start``."""
    return [
        make_reading(
            data_type, epoch_ms(start, minute), value, participant, **overrides
        )
        for minute, value in enumerate(values)
    ]


def make_resting_readings(
    start: str, movement: Sequence[float], participant: str = "p", **overrides
) -> list[dict]:
    """Build per-minute readings with a resting heart rate and the given movement values."""
    heart_rate_rows = make_series(
        HEART_RATE, start, [60] * len(movement), participant, **overrides
    )
    return heart_rate_rows + make_series(
        MOVEMENT, start, movement, participant, **overrides
    )


def make_readings_table(rows: Sequence[dict], extra_measure: str = "spo2") -> pa.Table:
    """Build an Arrow table of readings. Source columns default to consecutive lines of one file."""
    types = dict.fromkeys([*MEASURES, extra_measure], pa.float64())
    types |= {TIME: pa.int64(), "source_line": pa.int64()}
    columns = [*READING_COLUMNS, extra_measure]
    source_defaults = {
        "batch_folder": "b5",
        "source_file": "f.csv",
        "source_path": "b5/f.csv",
    }
    records = [
        {
            **source_defaults,
            "participant_folder": row[PARTICIPANT],
            "source_line": line,
            **row,
        }
        for line, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, types.get(name, pa.string())) for name in columns)
    )


def make_readings_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Return the output of `make_readings_table` as a DataFrame."""
    return spark.createDataFrame(make_readings_table(rows))


def write_export_files(root: Path, files: Mapping[str, str]) -> str:
    """Write export files under ``root`` and return its path."""
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in table.selectExpr(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
