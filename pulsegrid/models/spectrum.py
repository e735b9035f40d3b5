"""Frequency-domain heart-rate variability using a least-squares periodogram (Lomb, 1976)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    when,
)

from pulsegrid.functions.time import window_start
from pulsegrid.operators.clean import filter_plausible, filter_valid_time
from pulsegrid.schema import PARTICIPANT, TIME
from pulsegrid.sensors import BEATS, Sensor
from pulsegrid.session import register_module_by_value

register_module_by_value(__name__)

WINDOW_MS = 300_000
# Low-frequency (0.04-0.15 Hz) and high-frequency (0.15-0.4 Hz) bands, in cycles per window.
FREQUENCY_BANDS = (range(12, 45), range(45, 120))

_EPSILON = 1e-9


def hrv_spectrum(
    observations: DataFrame, sensor: Sensor = BEATS, min_beats: int = 60
) -> DataFrame:
    """Compute low- and high-frequency power per five-minute window with at least ``min_beats``.

    A sinusoid is fitted at each frequency using the actual beat timestamps, so gaps are handled
    without interpolation. ``lf_hf_ratio`` is null when high-frequency power is effectively zero.
    """
    beat = struct(pmod(TIME, lit(WINDOW_MS)).alias("ms"), "bbi")
    band_powers_udf = pandas_udf(
        _compute_window_powers, "lf_power double, hf_power double"
    )
    return (
        filter_plausible(filter_valid_time(observations), sensor)
        .groupBy(PARTICIPANT, window_start(TIME, WINDOW_MS).alias("window_start"))
        .agg(count("*").alias("n_bbi"), sort_array(collect_list(beat)).alias("beats"))
        .where(col("n_bbi") >= min_beats)
        .withColumn("powers", band_powers_udf("beats.ms", "beats.bbi"))
        .select(PARTICIPANT, "window_start", "n_bbi", "powers.*")
        .withColumn(
            "lf_hf_ratio",
            when(col("hf_power") >= _EPSILON, expr("lf_power / hf_power")),
        )
    )


def _compute_window_powers(times: pd.Series, intervals: pd.Series) -> pd.DataFrame:
    powers = [
        [_compute_band_power(*window, band) for band in FREQUENCY_BANDS]
        for window in zip(times, intervals)
    ]
    return pd.DataFrame(powers, columns=["lf_power", "hf_power"])


def _compute_band_power(
    offsets_ms: np.ndarray, bbi: np.ndarray, cycles: range
) -> float:
    angles = 2 * np.pi * np.outer(cycles, offsets_ms / WINDOW_MS)
    basis = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    projections = basis @ (bbi - bbi.mean())
    # Use the pseudoinverse: evenly spaced beats can make the sine zero or collinear with the cosine.
    gram_inverses = np.linalg.pinv(
        basis @ basis.swapaxes(1, 2), rcond=1e-12, hermitian=True
    )
    return (
        np.einsum("ki,kij,kj->", projections, gram_inverses, projections)
        * bbi.mean()
        / WINDOW_MS
    )
