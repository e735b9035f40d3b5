"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a sorted pandas DataFrame with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    sortable = [field for field in fields if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    table = table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    for field in fields:
        if pa.types.is_floating(field.type):
            assert (
                True not in table[field.name].is_nan().to_pylist()
            ), f"NaN in {field.name}"
    return table.to_pandas(
        types_mapper=lambda dtype: (
            pd.ArrowDtype(dtype) if pa.types.is_integer(dtype) else None
        )
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, with a rounding tolerance for doubles only."""
    actual = to_sorted_pandas(actual)
    expected = to_sorted_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    for name in expected.columns:
        tolerances = (
            {"rtol": 1e-9, "atol": 1e-9} if expected[name].dtype == float else {}
        )
        pd.testing.assert_series_equal(
            actual[name],
            expected[name],
            check_exact=not tolerances,
            obj=name,
            **tolerances,
        )


def prefetch_test_results(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> Iterator[dict]:
    """Call ``run_case`` with the parameters of each selected test that uses the calling fixture.

    Cases run concurrently because small jobs leave most cores idle. Yields a dict of futures
    keyed by parameter tuple.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(tuple(item.callspec.params.values()) for item in test_items)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
