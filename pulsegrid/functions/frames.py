"""Window expressions over ordered rows. Each runs in time linear in the partition size."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, count_if, expr, lag, last


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """Fill nulls with the most recent non-null value."""
    return last(value, ignorenulls=True).over(cumulative_frame(window))


def previous_non_null(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return last(value, ignorenulls=True).over(preceding_frame(window))


def next_non_null(col_name: str, window: WindowSpec) -> Column:
    """Return the column's first non-null value after the current row.

    Uses ``lead`` because an unbounded following frame would be recomputed for every row, and a
    reversed window would need another sort.
    """
    return expr(f"lead(`{col_name}`) IGNORE NULLS").over(window)


def is_run_start(col_name: str, window: WindowSpec) -> Column:
    """Check whether the column, which must be non-null, differs from the previous row."""
    return ~col(col_name).eqNullSafe(lag(col_name).over(window))


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Count the rows matching the condition, up to and including the current row."""
    return count_if(condition).over(cumulative_frame(window))
