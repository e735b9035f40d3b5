"""Input loaders and helpers shared by the queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from pulsegrid.operators.clean import Clock, coerce_readings, dedupe_observations
from pulsegrid.operators.minutes import build_minute_table
from pulsegrid.schema import LOAD_ORDER, MEASURES, READING_KEY
from pulsegrid.session import create_scratch_folder
from pulsegrid.sources.tables import read_table


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, including duplicates, and cast them to their declared types."""
    return coerce_readings(read_table(spark, data_dir, "readings"))


def load_observations(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Load and deduplicate the readings, keeping the first copy of each.

    Use ``packed`` for jobs that read all observations.
    """
    return dedupe_observations(read_table(spark, data_dir, "readings"), packed)


def load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations for all sensors, pruned to keys, load order, measures and time zone."""
    readings = read_table(spark, data_dir, "readings")
    selected_columns = {*READING_KEY, *LOAD_ORDER, *MEASURES, "timezone"}
    return dedupe_observations(
        readings.drop(*set(readings.columns) - selected_columns), packed=True
    )


def load_minute_table(
    spark: SparkSession, data_dir: str, *extra_columns: Column, clock: Clock = "utc"
) -> DataFrame:
    """Load the observations and build the minute-level table."""
    return build_minute_table(
        load_measurements(spark, data_dir), *extra_columns, clock=clock
    )


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if given, otherwise a new scratch folder for the query's output tables."""
    return out or create_scratch_folder(spark, "output")
