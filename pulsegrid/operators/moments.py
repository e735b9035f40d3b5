"""Combine partial aggregates into overall means and standard deviations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pulsegrid.functions.sql import derive, alias_columns


def moments(value: str) -> Column:
    """Aggregate values into a struct of their count, sum and sum of squared deviations."""
    sum_sq_dev = f"var_pop({value}) * count({value})"
    return expr(
        f"struct(count({value}) AS n, sum({value}) AS total, {sum_sq_dev} AS squares)"
    )


def pool_moments(
    partials: DataFrame, keys: Sequence[str], names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and merge each ``<name>_moments`` into ``<name>_mean`` and ``<name>_sd``.

    Deviations are relative to the group mean, which avoids the catastrophic cancellation of raw
    sums of squares.
    """
    window = f"(PARTITION BY {', '.join(keys)})"
    means, statistics = {}, {}
    for name in names:
        n = f"{name}_moments.n"
        total = f"{name}_moments.total"
        mean = f"{name}_centre"
        means[mean] = f"try_divide(sum({total}) OVER {window}, sum({n}) OVER {window})"
        sum_sq_dev = f"sum({name}_moments.squares + {n} * pow(try_divide({total}, {n}) - {mean}, 2))"
        statistics[f"{name}_mean"] = f"max({mean})"
        statistics[f"{name}_sd"] = (
            f"if(sum({n}) > 1, sqrt({sum_sq_dev} / (sum({n}) - 1)), NULL)"
        )
    return (
        derive(partials, **means)
        .groupBy(*keys)
        .agg(*extra_aggs, *alias_columns(**statistics))
    )
