"""Tests that counter arrays are summed exactly for counts of any magnitude."""

import numpy as np
import pytest

from pulsegrid.llm.counters import sum_counters


@pytest.mark.parametrize("size", [7, 10_001])
def test_sums_are_exact_across_integer_widths(spark, size):
    def update_counters(batch, counters):
        np.add.at(counters, batch["slot"].to_numpy(), batch["n"].to_numpy())

    increments = [1, 255, 256, 65_535, 2**32, 2**60 + 1]
    slots = np.linspace(0, size - 1, len(increments), dtype=int).tolist()
    df = spark.createDataFrame(list(zip(slots, increments)) * 3, "slot long, n long")
    expected = np.zeros(size, np.int64)
    expected[slots] = [3 * increment for increment in increments]
    assert (
        sum_counters(df.repartition(4), update_counters, size).tolist()
        == expected.tolist()
    )
