"""Date and time arithmetic on epoch milliseconds, independent of the session time zone."""

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday

from pulsegrid.functions.sql import literal

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_MINUTES = 24 * 60

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

UTC_FALLBACK = "UTC_fallback"


def bucket(value: str, width: int) -> Column:
    """Return the fixed-width bucket index, ``floor(value / width)``."""
    return expr(f"floor(({value}) / {width})")


def epoch_ms(value: str) -> Column:
    """Truncate a number to integer epoch milliseconds; null outside the years 1 to 9999."""
    ms = f"try_cast({value} AS bigint)"
    return expr(f"if({ms} >= {_MIN_EPOCH_MS} AND {ms} <= {_MAX_EPOCH_MS}, {ms}, NULL)")


def epoch_day_to_date(epoch_day: str) -> Column:
    """Convert days since the Unix epoch to a date."""
    return expr(f"date_from_unix_date(int({epoch_day}))")


def date_of(ms: str) -> Column:
    """Convert epoch milliseconds to a date."""
    return epoch_day_to_date(f"floor(({ms}) / {DAY_MS})")


def hour_of(ms: str) -> Column:
    """Extract the hour of day (0 to 23) from epoch milliseconds."""
    return expr(f"int(pmod({ms}, {DAY_MS}) DIV {HOUR_MS})")


def window_start(ms: str, width_ms: int) -> Column:
    """Return the start timestamp of the ``width_ms`` tumbling window that contains ``ms``."""
    return expr(f"timestamp_millis(floor(({ms}) / {width_ms}) * {width_ms})")


def minute_start(epoch_minute: str) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return expr(f"timestamp_millis(({epoch_minute}) * {MINUTE_MS})")


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date, weekday(date))


@cache
def iana_zones() -> tuple[str, ...]:
    """Return the IANA time zone names, excluding placeholder entries."""
    return tuple(sorted(zoneinfo.available_timezones() - {"Factory", "localtime"}))


def iana_zone(name: str) -> Column:
    """Return the name if it exactly matches an IANA time zone, otherwise null.

    Spark itself would also accept offsets and abbreviations, and fail on unknown names.
    """
    return expr(
        f"if({name} IN ({', '.join(map(literal, iana_zones()))}), {name}, NULL)"
    )


def zone_offset_ms(ms: str, zone: str) -> str:
    """Build SQL for an IANA zone's UTC offset in milliseconds at ``ms``; 0 for a null zone."""
    # Java has dropped the name ROC, which IANA keeps as a link.
    java_zone = f"if({zone} = 'ROC', 'Asia/Taipei', {zone})"
    local_ms = f"unix_millis(from_utc_timestamp(timestamp_millis({ms}), {java_zone}))"
    return f"coalesce({local_ms} - ({ms}), 0)"


def to_local_ms(ms: str, zone: str) -> Column:
    """Shift epoch milliseconds so that, read as UTC, they give the local time in an IANA zone.

    A null zone means UTC.
    """
    return expr(f"{ms} + {zone_offset_ms(ms, zone)}")


def to_timestamp_ntz(ms: str) -> Column:
    """Convert the result of `to_local_ms` to a timestamp without time zone."""
    return expr(f"timestampadd(MILLISECOND, {ms}, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
