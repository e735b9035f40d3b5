"""Tests for the HRV spectrum against a least-squares reference and a known sine wave."""

import numpy as np
import pytest

from pulsegrid.models.spectrum import hrv_spectrum
from tests.builders import BEAT, make_reading, make_readings_df


def fitted_power(timestamps_ms, bbi, cycles):
    angles = 2 * np.pi * cycles * timestamps_ms / 300_000
    design_matrix = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, bbi - bbi.mean())[0]
    return fitted @ fitted * bbi.mean() / 300_000


def test_band_powers_match_reference_values(spark):
    rng = np.random.default_rng(0)
    regular_ms = np.arange(0, 300_000, 1000)
    irregular_ms = rng.choice(300_000, 60, replace=False)
    windows = {
        "breathing": (regular_ms, 1000 + 40 * np.sin(2 * np.pi * regular_ms / 4000)),
        "flat": (regular_ms[::2], np.full(150, 800.0)),
        "noisy": (irregular_ms, rng.uniform(700, 900, 60)),
        "too few": (regular_ms[:59], np.full(59, 800.0)),
    }
    rows = [
        make_reading(BEAT, int(timestamp_ms), bbi, participant_id)
        for participant_id, beats in windows.items()
        for timestamp_ms, bbi in zip(*beats)
    ]
    breathing, flat, noisy = sorted(
        hrv_spectrum(make_readings_df(spark, rows)).collect()
    )
    assert (breathing.lf_power, breathing.hf_power) == pytest.approx((0, 40**2 / 2))
    assert (flat.lf_power, flat.hf_power, flat.lf_hf_ratio) == (0, 0, None)
    powers = [fitted_power(*windows["noisy"], cycles) for cycles in range(120)]
    assert (noisy.lf_power, noisy.hf_power) == pytest.approx(
        (sum(powers[12:45]), sum(powers[45:]))
    )
