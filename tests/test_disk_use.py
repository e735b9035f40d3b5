"""Test that jobs over all readings shuffle only a few bytes per reading, not whole rows."""

import pytest
from pyspark.sql.functions import lit

from pulsegrid.operators.combine import union_by_name
from pulsegrid.queries.catalog import QUERIES
from pulsegrid.sources.tables import write_tables
from tests.builders import epoch_ms
from tests.traffic import N_READINGS, make_dense_readings, measure_shuffle_bytes

# Shuffle limit for each query, in bytes per reading.
QUERY_BYTES = {
    "minute_states_local": 15,
    "label_observations": 10,
    "period_summary_long": 8,
    "learn_sleep_from_diary": 8,
    "daily_state_summary_local": 8,
    "period_summary_local": 8,
    "latent_sleep_states": 8,
    "sleep_hrv": 8,
    "wear_agreement": 8,
    "minute_signals": 8,
}


@pytest.fixture(scope="module")
def dense_study(spark, tmp_path_factory):
    """Write a study with two small batches, then the main batch and a batch of a few corrections."""
    folder = str(tmp_path_factory.mktemp("dense"))
    readings_df = make_dense_readings(spark)
    subset_df = readings_df.where(
        f"unix_timestamp_ms = {epoch_ms('2024-01-01 22:00')} AND participant_id = 'p0'"
    )
    early_batches = (
        subset_df.withColumn("batch_folder", lit(name)) for name in ("b2", "b3")
    )
    corrections_df = readings_df.where(
        "source_line = 0 AND unix_timestamp_ms DIV 86400000 % 14 = 0"
    )
    tables = {
        "readings": union_by_name([readings_df, *early_batches]),
        "new_readings": corrections_df.withColumn("batch_folder", lit("b1")),
        "downloads": spark.range(4).selectExpr(
            "array('b2', 'b3', 'b5', 'b1')[id] batch_folder",
            "timestamp_seconds(id) downloaded_at",
        ),
        "sleep_diary": spark.range(1).selectExpr(
            "id AS entry_id",
            "'p0' AS participant_id",
            "timestamp'2024-01-01 22:00:00Z' AS fell_asleep_at",
            "timestamp'2024-01-02 06:00:00Z' AS woke_at",
        ),
    }
    write_tables(tables, folder)
    return folder


@pytest.mark.parametrize("name", QUERY_BYTES)
def test_query_stays_within_shuffle_limit(spark, dense_study, name, record_property):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: QUERIES[name](spark, dense_study)
    )
    record_property("bytes_per_reading", shuffle_bytes / N_READINGS)
    assert 0 < shuffle_bytes / N_READINGS < QUERY_BYTES[name]
