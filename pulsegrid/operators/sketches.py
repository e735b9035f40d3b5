"""Approximate quantiles and distinct counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from pulsegrid.functions.time import MINUTE_MS, bucket, date_of, week_start
from pulsegrid.operators.clean import drop_missing, filter_by_sensors, filter_valid_time
from pulsegrid.schema import DATA_TYPE, PARTICIPANT, TIME
from pulsegrid.sensors import SENSORS, Sensors

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Quantiles have a relative rank error of at most 1/500.
_QUANTILE_ACCURACY = 500
# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
_DISTINCT_METRICS = ("participants", "minutes", "readings")


def approx_reading_quantiles(
    observations: DataFrame,
    sensors: Sensors = SENSORS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of the unfiltered values of each sensor that has plausibility limits.

    The result has per-participant rows and cohort-level rows with a null ``participant_id``.
    """
    bounded_sensors = (sensors.beats, sensors.heart_rate, sensors.stress)
    value = coalesce(*(sensor.value() for sensor in bounded_sensors))
    values_df = drop_missing(
        filter_by_sensors(observations, *bounded_sensors).withColumn("value", value),
        "value",
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        values_df.groupingSets(
            [[DATA_TYPE, PARTICIPANT], [DATA_TYPE]], DATA_TYPE, PARTICIPANT
        )
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select(DATA_TYPE, PARTICIPANT, "pct", "n_values", "estimate")
    )


def coverage_sketches(readings: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches per download batch, data type and UTC week."""
    key_hashes = (
        xxhash64(PARTICIPANT),
        xxhash64(PARTICIPANT, bucket(TIME, MINUTE_MS)),
        xxhash64(PARTICIPANT, TIME),
    )
    return (
        filter_valid_time(readings)
        .groupBy(
            "batch_folder", DATA_TYPE, week_start(date_of(TIME)).alias("week_start")
        )
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(key_hash, _HLL_BITS).alias(name)
                for name, key_hash in zip(_DISTINCT_METRICS, key_hashes)
            ),
        )
    )


def approx_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct participants, minutes and readings per data type and week from sketches.

    A null ``week_start`` marks the total over all weeks. Values that appear in several download
    batches are counted once.
    """
    return sketches.groupingSets(
        [[DATA_TYPE, "week_start"], [DATA_TYPE]], DATA_TYPE, "week_start"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"est_{name}")
            for name in _DISTINCT_METRICS
        ),
    )
