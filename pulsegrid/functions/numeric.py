"""Numeric expressions that represent missing, unparseable and non-finite values as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

# A decimal number with optional sign and exponent. A plain cast would also accept "1d" or "0x1p3".
_DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def finite(value: str) -> Column:
    """Cast to double, returning null for NaN or infinity. Spark orders NaN above infinity."""
    return expr(f"if(abs(double({value})) < double('inf'), double({value}), NULL)")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    parsed = f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    return expr(f"nullif(nullif({parsed}, double('inf')), double('-inf'))")


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return expr(f"try_divide(100 * double({part}), {total})")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def count_distinct_with_null(value: str) -> Column:
    """Count distinct values, including null."""
    return expr(f"count(DISTINCT {value}) + int(count({value}) < count(*))")
