"""Helpers for building columns from SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | float) -> str:
    """Format a string or double as a SQL literal. A bare ``0.6`` would be parsed as a decimal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)}')"


def alias_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``agg`` or ``select``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive(table: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, each evaluated against the input table."""
    return table.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )
