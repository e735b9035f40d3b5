"""Read and write Parquet tables in a folder, including observations partitioned by sensor."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsegrid.errors import InvalidInputError
from pulsegrid.functions.text import slugify, slugify_str
from pulsegrid.schema import DATA_TYPE
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import (
    COMPACT_PARQUET_OPTIONS,
    run_concurrently,
    tuned_for_readings,
)
from pulsegrid.sources.storage import Location

CLEAN_TABLE = "clean_observations"


def table_path(folder: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a folder of them."""
    if not folder:
        raise ValueError(f"No folder was given for the table {name}")
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in the folder."""
    return Location(spark, table_path(folder, name)).exists()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, raising an error if it does not exist."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write a table, overwriting any existing one with the same name, and read it back."""
    path = table_path(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with tuned_for_readings(rows.sparkSession):
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write one or more independent tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    jobs = (partial(write_table, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *jobs)))


def write_by_sensor(
    observations: DataFrame, folder: str, sensors: Sensors = SENSORS
) -> DataFrame:
    """Write ``clean_observations`` partitioned by the data type's ``slug`` and read it back.

    Partitioning lets a single copy of the data be read in full or by sensor.
    Data types that differ only in punctuation share a partition.
    """
    known_data_types = [sensor.data_type for sensor in sensors]
    with_slug = observations.withColumn("slug", slugify(DATA_TYPE, known_data_types))
    return write_table(with_slug, folder, CLEAN_TABLE, "slug")


def read_sensor(
    spark: SparkSession, folder: str, data_type: str, required: bool = True
) -> DataFrame:
    """Read a data type's partition. If it is missing, raise if ``required``, else return no rows."""
    partition_dir = (
        Location(spark, table_path(folder, CLEAN_TABLE))
        / f"slug={slugify_str(data_type)}"
    )
    if partition_dir.exists():
        return spark.read.parquet(partition_dir.uri)
    if required:
        raise InvalidInputError(f"There is no dataset for {data_type} in {folder}")
    return read_table(spark, folder, CLEAN_TABLE).drop("slug").where(lit(False))
