"""Test helpers for measuring how much shuffle data a job writes to disk."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schema import MEASURES, READING_COLUMNS
from tests.builders import HEART_RATE, epoch_ms

N_READINGS = 60_000


def make_dense_readings(spark: SparkSession) -> DataFrame:
    """Build `N_READINGS` synthetic 1 Hz heart rate readings for five participants over 20 days."""
    null_measure_exprs = (
        f"double(NULL) AS {name}" for name in MEASURES if name != "beats_per_minute"
    )
    offset_seconds_expr = "id DIV 600 % 20 * 86400 + id % 600"
    readings_df = spark.range(N_READINGS).selectExpr(
        "'p' || id DIV 12000 AS participant_id",
        f"'{HEART_RATE}' AS data_type",
        f"{epoch_ms('2024-01-01 22:00')} + ({offset_seconds_expr}) * 1000 AS unix_timestamp_ms",
        "'Europe/London' AS timezone",
        "string(timestamp_millis(unix_timestamp_ms)) AS iso_date",
        "'band' AS device_type",
        "double(60 + pmod(hash(id), 30)) AS beats_per_minute",
        *null_measure_exprs,
        "participant_id AS participant_folder",
        "'b5' AS batch_folder",
        "md5(string(id DIV 600)) || '.csv' AS source_file",
        "concat_ws('/', batch_folder, participant_id, data_type, source_file) AS source_path",
        "id % 600 AS source_line",
    )
    return readings_df.select(*READING_COLUMNS)


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> int:
    """Run `job`, materialize any DataFrame it returns, and return the shuffle bytes written."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    initial_sizes = get_file_sizes()
    observed_sizes = {}
    stop_event = Event()

    def poll_file_sizes() -> None:
        # Poll while the job runs, since Spark deletes completed shuffle files on garbage collection.
        while not stop_event.wait(0.05):
            observed_sizes.update(get_file_sizes())

    polling_thread = Thread(target=poll_file_sizes)
    polling_thread.start()
    try:
        if (result_df := job()) is not None:
            result_df.write.format("noop").mode("append").save()
    finally:
        stop_event.set()
        polling_thread.join()
    return sum(
        size
        for path, size in (observed_sizes | get_file_sizes()).items()
        if path not in initial_sizes
    )
