"""Test folder linking and connected components against brute-force results."""

import random

import pyarrow.parquet as pq

from pulsegrid.operators.graph import connected_components
from pulsegrid.queries.definitions import render_definition_sql
from pulsegrid.queries.quality import link_renamed_folders
from tests.builders import BEAT, epoch_ms, make_reading, make_readings_table
from tests.compare import assert_same, run_sql


def test_connected_components_on_long_shuffled_chain_and_clique(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    clique = [(a, b) for a in range(5) for b in range(5)]
    edges_df = spark.createDataFrame([*zip(chain, chain[1:]), *clique], "a int, b int")
    expected = dict.fromkeys(range(101, 300), 100) | dict.fromkeys(range(1, 5), 0)
    assert dict(connected_components(edges_df).collect()) == expected


def test_linking_counts_beats_shared_by_all_folders(spark, tmp_path):
    rng = random.Random(5)
    folders = [f"folder {i}" for i in range(40)]
    folders_per_beat = [folders] * 6 + [
        rng.sample(folders, rng.randint(2, 5)) for _ in range(170)
    ]
    rows = [
        make_reading(BEAT, epoch_ms("2024-01-01", minute), 800, participant)
        for minute, group in enumerate(folders_per_beat)
        for participant in group
    ]
    pq.write_table(make_readings_table(rows), tmp_path / "readings.parquet")
    expected = run_sql(render_definition_sql("link_renamed_folders"), str(tmp_path))
    assert {0, 1, 2} <= set(expected["n_links"].to_pylist())
    assert_same(link_renamed_folders(spark, str(tmp_path)), expected)
