"""Clean unioned readings into observations: cast types, deduplicate, add UTC and local time."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, count
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nullif,
    timestamp_millis,
)

from pulsegrid.functions.numeric import finite, parse_decimal
from pulsegrid.functions.sql import derive, literal
from pulsegrid.functions.text import strip
from pulsegrid.functions.time import (
    UTC_FALLBACK,
    date_of,
    epoch_ms,
    hour_of,
    iana_zone,
    to_timestamp_ntz,
    to_local_ms,
)
from pulsegrid.operators.dedupe import first_copies
from pulsegrid.schema import DATA_TYPE, LOCAL_COLUMNS, MEASURES, OPTIONAL_MEASURES, TIME
from pulsegrid.sensors import Sensor

Clock = Literal["utc", "local"]


def is_local(clock: Clock) -> bool:
    """Return whether dates and hours use the participant's local time rather than UTC."""
    if clock not in ("utc", "local"):
        raise ValueError(f"clock must be 'utc' or 'local', not {clock!r}")
    return clock == "local"


def sanitize_names(names: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Convert names to valid identifiers that are unique and not in ``reserved``, ignoring case.

    Already valid names take priority, so an unexpected column never takes a known column's name.
    """
    base_names = [_to_identifier(name) for name in names]
    used_names = set(map(_fold_case, reserved))
    resolved_names = {}
    for index in sorted(
        range(len(names)), key=lambda i: (base_names[i] != names[i], i)
    ):
        candidates = chain(
            [base_names[index]],
            (f"{base_names[index]}_{suffix}" for suffix in count(2)),
        )
        resolved_names[index] = next(
            candidate
            for candidate in candidates
            if _fold_case(candidate) not in used_names
        )
        used_names.add(_fold_case(resolved_names[index]))
    return [resolved_names[index] for index in range(len(names))]


def _fold_case(name: str) -> str:
    """Fold case like Spark, which also matches letters by uppercase form (e.g. micro and mu)."""
    return "".join(char.upper()[0].lower()[0] for char in name)


def _to_identifier(name: str) -> str:
    base_name = "".join(
        char if char.isalpha() or char.isdecimal() else "_" for char in name
    )
    return base_name if base_name[:1].isalpha() else f"X{base_name}"


def normalize_column_names(table: DataFrame) -> DataFrame:
    """Rename columns to valid, unique identifiers."""
    return table.toDF(*sanitize_names(table.columns))


def coerce_numeric(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to finite doubles. Unparseable values and missing columns become null."""
    dtypes = dict(table.dtypes)

    def to_double(name: str) -> Column:
        convert = parse_decimal if dtypes.get(name) == "string" else finite
        return convert(f"`{name}`" if name in dtypes else "NULL")

    return table.withColumns({name: to_double(name) for name in columns})


def coerce_time(readings: DataFrame) -> DataFrame:
    """Cast the time to integer epoch milliseconds, or null if invalid or outside years 1-9999."""
    if dict(readings.dtypes)[TIME] == "string":
        readings = coerce_numeric(readings, [TIME])
    return readings.withColumn(TIME, epoch_ms(TIME))


def coerce_readings(readings: DataFrame) -> DataFrame:
    """Cast the time and all measures to their declared types without dropping rows."""
    optional_measures = [name for name in OPTIONAL_MEASURES if name in readings.columns]
    return coerce_numeric(coerce_time(readings), [*MEASURES, *optional_measures])


def dedupe_observations(readings: DataFrame, packed: bool = False) -> DataFrame:
    """Coerce types (measures become finite or null), apply `first_copies` and add ``date_utc``."""
    return add_utc_date(
        first_copies(coerce_readings(readings), packed=packed).drop("date_utc")
    )


def add_utc_date(table: DataFrame) -> DataFrame:
    """Add ``date_utc`` if missing. Grouping by the existing column avoids a shuffle."""
    return (
        table
        if "date_utc" in table.columns
        else table.withColumn("date_utc", date_of(TIME))
    )


def add_utc_time(table: DataFrame) -> DataFrame:
    """Add ``ts_utc``, ``date_utc`` and ``hour_utc``."""
    return add_utc_date(table).withColumns(
        {"ts_utc": timestamp_millis(TIME), "hour_utc": hour_of(TIME)}
    )


def clean_timezone(table: DataFrame) -> DataFrame:
    """Trim ``timezone``, setting it to null if the value is empty or the column is missing."""
    zone_expr = "timezone" if "timezone" in table.columns else "NULL"
    return table.withColumn("timezone", nullif(strip(f"string({zone_expr})"), lit("")))


def add_valid_zone(table: DataFrame) -> DataFrame:
    """Trim ``timezone`` and add ``valid_zone``: the name if it is a valid IANA zone, else null."""
    return clean_timezone(table).withColumn("valid_zone", iana_zone("timezone"))


def add_local_time(table: DataFrame) -> DataFrame:
    """Add ``ts_local``, ``date_local``, ``hour_local`` and ``timezone_used``, unless present.

    Values are wall-clock times in each row's time zone. Rows without a valid zone fall back to
    UTC, which is recorded in ``timezone_used``.
    """
    if set(LOCAL_COLUMNS) <= set(table.columns):
        return table
    return (
        add_valid_zone(table)
        .withColumn("_wall_ms", to_local_ms(TIME, "valid_zone"))
        .withColumns(
            {
                "ts_local": to_timestamp_ntz("_wall_ms"),
                "date_local": date_of("_wall_ms"),
                "hour_local": hour_of("_wall_ms"),
                "timezone_used": coalesce("valid_zone", lit(UTC_FALLBACK)),
            }
        )
        .drop("valid_zone", "_wall_ms")
    )


def clean_observations(readings: DataFrame) -> DataFrame:
    """Normalize column names, deduplicate, trim the time zone, and add UTC and local time."""
    return add_times(dedupe_observations(normalize_column_names(readings), packed=True))


def add_times(observations: DataFrame) -> DataFrame:
    """Trim the time zone and recompute the UTC and local time columns."""
    return add_local_time(add_utc_time(observations.drop(*LOCAL_COLUMNS)))


def add_analysis_date(observations: DataFrame, clock: Clock = "utc") -> DataFrame:
    """Add the ``date`` and ``hour`` columns that daily summaries group by."""
    if is_local(clock):
        return derive(
            add_local_time(observations), date="date_local", hour="hour_local"
        )
    return add_utc_date(observations).withColumns(
        {"date": col("date_utc"), "hour": hour_of(TIME)}
    )


def drop_missing(table: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null."""
    return table.where(isnotnull(column))


def filter_valid_time(table: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp."""
    return drop_missing(table, TIME)


def filter_by_sensors(table: DataFrame, *sensors: Sensor) -> DataFrame:
    """Keep rows from these sensors. The predicate is pushed past deduplication to the scan."""
    data_types = ", ".join(literal(sensor.data_type) for sensor in sensors)
    return table.where(f"{DATA_TYPE} IN ({data_types})")


def filter_plausible(observations: DataFrame, *sensors: Sensor) -> DataFrame:
    """Keep rows from these sensors whose measure is within the sensor's plausibility limits."""
    is_plausible = reduce(
        or_, (sensor.recorded() & sensor.plausible() for sensor in sensors)
    )
    return filter_by_sensors(observations, *sensors).where(is_plausible)
