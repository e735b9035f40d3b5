"""Test ranks, quantiles and sketches against exact NumPy and pandas results."""

import numpy as np
import pandas as pd
import pytest

from pulsegrid.operators.ordering import exact_quantiles, rank_by_count
from pulsegrid.queries import quality
from pulsegrid.queries.definitions import render_definition_sql
from pulsegrid.schema import DATA_TYPE, PARTICIPANT, TIME
from tests.builders import collect_sorted_rows
from tests.compare import data_folder, run_sql


@pytest.fixture
def many_ranges(spark):
    """Return a session with AQE coalescing disabled so small tables keep all shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_ranks_are_consecutive_across_range_partitions(many_ranges):
    df = many_ranges.range(500).selectExpr("string(id) AS name", "id * 7 % 11 AS n")
    ranked = collect_sorted_rows(
        rank_by_count(df, "n", "name"), "-n", "name", "sort_order"
    )
    assert [row[-1] for row in ranked] == list(range(1, 501))


def test_quantiles_are_exact_across_range_partitions(many_ranges):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=1000),
        "mostly one value": np.append(np.zeros(700), rng.normal(size=301)),
        "four": np.array([1.0, 2, 3, 10]),
        "one": np.array([5.0]),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values] + [
        ("no", None)
    ]
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "high": 0.99, "most": 1}
    df = many_ranges.createDataFrame(rows, "name string, x double")
    result = exact_quantiles(df, ["name"], "x", probabilities).collect()
    assert {name: quantiles for name, *quantiles in result} == {
        name: pytest.approx(np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    }


def test_approximate_quantile_rank_error_is_within_one_percent(spark):
    data_dir = data_folder("sf0.01")
    values = (
        run_sql(render_definition_sql("limited_values"), data_dir).to_pandas().dropna()
    )
    groups = dict(iter(values.groupby([DATA_TYPE, PARTICIPANT])["value"]))
    groups |= {
        (name, None): group for name, group in values.groupby(DATA_TYPE)["value"]
    }
    rows = quality.approx_reading_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(groups)
    for data_type, participant, pct, n_values, estimate in rows:
        group = groups[data_type, participant]
        assert n_values == len(group)
        assert (group == estimate).any()
        assert (group < estimate).sum() <= (pct + 1) / 100 * n_values + 1
        assert (group <= estimate).sum() >= (pct - 1) / 100 * n_values - 1


def test_coverage_estimates_are_within_five_percent(spark):
    data_dir = data_folder("sf0.01")
    readings = pd.read_parquet(f"{data_dir}/readings.parquet").dropna(subset=TIME)
    readings["minute"] = readings[TIME] // 60_000
    readings["week"] = (
        pd.to_datetime(readings[TIME], unit="ms")
        .dt.to_period("W")
        .dt.start_time.dt.date
    )
    groups = dict(iter(readings.groupby([DATA_TYPE, "week"])))
    groups |= {(name, None): group for name, group in readings.groupby(DATA_TYPE)}
    estimates = quality.approx_coverage(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for data_type, week, n_rows, *approx_counts in estimates:
        group = groups[data_type, week]
        exact_counts = [
            group.groupby([PARTICIPANT, *keys]).ngroups
            for keys in ([], ["minute"], [TIME])
        ]
        assert n_rows == len(group)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
