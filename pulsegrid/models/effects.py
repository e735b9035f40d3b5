"""Two-way fixed effects model of a daily value by participant and calendar date."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from pulsegrid.schema import DAY_KEY, PARTICIPANT
from pulsegrid.session import materialize


def fit_participant_date_effects(
    daily: DataFrame, value_col: str = "hr_mean_24hr", tolerance: float = 1e-4
) -> DataFrame:
    """Return the least-squares ``fitted`` value and ``residual`` for each dated observation.

    Demeaning by participant removes the participant effects and leaves one linear equation per
    calendar date, regardless of cohort size. The system is solved by matrix-free conjugate
    gradient: each matrix-vector product is one pass over the participants' date lists.
    """
    df = materialize(daily.select(*DAY_KEY, value_col).dropna(), "days")
    date_totals = (
        df.withColumn("centred", _demean_by_participant(col(value_col)))
        .groupBy("date")
        .agg(count("*"), F.sum("centred"))
    )
    dates, counts, rhs = date_totals.toArrow().sort_by("date").columns
    date_index = pa.table(
        {"date": dates, "place": np.arange(len(dates), dtype=np.int32)}
    )
    df = df.join(df.sparkSession.createDataFrame(date_index), "date")
    participant_dates = df.groupBy(PARTICIPANT).agg(
        collect_list("place").alias("places")
    )
    participant_dates = materialize(participant_dates, "calendars")

    def matvec(effects: np.ndarray) -> np.ndarray:
        effects_array = lit(effects)
        total = aggregate("places", lit(0.0), lambda acc, idx: acc + effects_array[idx])
        mean_sums = (
            participant_dates.withColumn("mean", total / size("places"))
            .select(explode("places").alias("place"), "mean")
            .groupBy("place")
            .sum("mean")
        )
        return counts.to_numpy() * effects - [
            mean_sum for _, mean_sum in sorted(mean_sums.collect())
        ]

    # Tighten the tolerance for the worst case: when dates are linked in a chain by single
    # participants, the error grows with the chain length.
    tolerance /= max(len(dates), 1)
    effects = _solve_conjugate_gradient(
        matvec, rhs.to_numpy(), counts.to_numpy(), tolerance
    )
    residual = _demean_by_participant(col(value_col) - lit(effects)[col("place")])
    return df.withColumn("residual", residual).select(
        *DAY_KEY,
        value_col,
        (col(value_col) - col("residual")).alias("fitted"),
        "residual"
    )


def _demean_by_participant(value: Column) -> Column:
    return value - avg(value).over(Window.partitionBy(PARTICIPANT))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a consistent, positive semi-definite system using a diagonal ``preconditioner``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    rho = residual @ direction
    for _ in range(10 * len(rhs) + 1):
        if np.linalg.norm(residual) <= tolerance:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, rho_prev = residual @ (residual / preconditioner), rho
        direction = residual / preconditioner + direction * (rho / rho_prev)
    raise ArithmeticError("The date effects did not converge")
