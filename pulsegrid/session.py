"""Spark session setup, shared scratch storage and concurrent job execution."""

import sys
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schema import TIME
from pulsegrid.sources.storage import Location

T = TypeVar("T")

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sensor rows compress so well that a megabyte of shuffle data can take seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job generates more classes than the default cache holds; a stream would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column takes longer than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Writer options for sensor rows. Parquet v2 delta-encodes timestamps and line numbers, but would
# choose a far larger dictionary encoding when values repeat, as in overlapping downloads.
_MONOTONIC_COLUMNS = (
    TIME,
    "iso_date",
    "source_line",
    "ts_utc",
    "ts_local",
    "minute",
    "minute_ts",
)
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _MONOTONIC_COLUMNS},
}

# Readings grow to about 50x their on-disk size in a sort, so default-sized partitions would spill.
_READING_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # A row can hold a whole night, so the default row limit per batch does not bound worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Spark's default Parquet timestamp type cannot be delta-encoded.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_tuning_lock = Lock()
_tuning_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. None of the defaults affect results."""
    builder = SparkSession.builder.appName("pulsegrid")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages that are expensive for their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def tuned_for_readings(spark: SparkSession) -> Iterator[None]:
    """Temporarily size partitions so that tasks can sort or aggregate readings in memory.

    Contexts may overlap, including across threads. The last to exit restores the session settings.
    """
    with _tuning_lock:
        if not _tuning_ref_counts[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key, None) for key in _READING_SETTINGS
            }
            _apply_settings(spark, _READING_SETTINGS)
        _tuning_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _tuning_lock:
            _tuning_ref_counts[spark] -= 1
            if not _tuning_ref_counts[spark]:
                del _tuning_ref_counts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does.
    """
    folder, cleanup = Location(spark, _checkpoint_root(spark)).make_temporary_folder(
        name
    )
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Its results must be written before then."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsegrid-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer the
    table's actual size, so a join broadcasts it only if it is small. ``compact`` uses the compact
    Parquet options and `tuned_for_readings`: slower, but worth it for tables that scale with readings.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, name)}/rows"
    if compact:
        with tuned_for_readings(spark):
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors then need numpy, pandas and pyarrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
