"""Jobs that write one daily table per summary and combine them."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsegrid.operators import beats, daily
from pulsegrid.operators.clean import Clock, dedupe_observations
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.ordering import sort_by_key
from pulsegrid.operators.quality import count_duplicate_keys, require_sensor
from pulsegrid.schema import DAY_KEY, DETAILED_TABLES, SIMPLE_TABLES
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import run_concurrently, materialize
from pulsegrid.sources.tables import has_table, read_table, write_table, write_tables

# Maps each detailed table to its operator and the `Sensors` field it summarises.
DETAILED_OPERATORS = {
    "daily_adherence": (beats.daily_adherence, "beats"),
    "daily_hrv": (beats.daily_hrv, "beats"),
    "daily_stress": (daily.daily_stress, "stress"),
    "daily_steps": (daily.daily_steps, "steps"),
    "daily_hr": (daily.daily_hr, "heart_rate"),
}


def write_daily_table(
    readings: DataFrame,
    folder: str,
    name: str,
    clock: Clock = "utc",
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Write and return one detailed table from stacked readings. Fails if its sensor is missing."""
    summarise, sensor_field = DETAILED_OPERATORS[name]
    sensor = getattr(sensors, sensor_field)
    observations = dedupe_observations(require_sensor(readings, sensor))
    return write_table(summarise(observations, clock, sensor), folder, name)


def split_daily(
    combined: DataFrame, tables: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split a combined daily table into its component tables, dropping all-null days from each."""
    return {
        name: combined.select(*DAY_KEY, *columns).dropna("all", subset=columns)
        for name, columns in tables.items()
    }


def write_simple_tables(
    observations: DataFrame,
    folder: str,
    clock: Clock = "utc",
    sensors: Sensors = SENSORS,
) -> DataFrame:
    """Write the four simple tables and their join, ``daily_all_simple``, and return the join.

    All are computed in a single pass. A missing sensor produces an empty table.
    """
    combined = materialize(daily.daily_simple(observations, clock, sensors), "simple")
    tables = split_daily(combined, SIMPLE_TABLES)
    tables["daily_all_simple"] = sort_by_key(combined, DAY_KEY)
    return write_tables(tables, folder)["daily_all_simple"]


def write_detailed_tables(
    observations: DataFrame,
    folder: str,
    clock: Clock = "utc",
    sensors: Sensors = SENSORS,
) -> None:
    """Write the five detailed tables (empty for missing sensors), reading each sensor once."""
    combined = materialize(
        daily.daily_features(observations, clock, sensors), "detailed"
    )
    write_tables(split_daily(combined, DETAILED_TABLES), folder)


def combine_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Join the detailed tables found in ``folder`` into ``daily_all``, and return it.

    ``repeated_days`` lists participant-dates that are duplicated in any input table, since their
    joined rows are unreliable. It is written even when empty.
    """
    names = [name for name in DETAILED_TABLES if has_table(spark, folder, name)]
    tables = run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )
    combined = sort_by_key(daily.combine_daily(tables), DAY_KEY)
    days = union_by_name(
        table.select(lit(name).alias("table_name"), *DAY_KEY)
        for name, table in zip(names, tables)
    )
    outputs = {
        "daily_all": combined,
        "repeated_days": count_duplicate_keys(days, days.columns),
    }
    return write_tables(outputs, folder)["daily_all"]
