"""Per-participant thresholds between resting and active heart rate."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pulsegrid.operators.clean import drop_missing
from pulsegrid.schema import PARTICIPANT
from pulsegrid.session import register_module_by_value

register_module_by_value(__name__)

_SCHEMA = (
    "participant_id string, n_minutes long, threshold double, "
    "low_mean double, high_mean double, n_low long"
)


def personal_hr_threshold(minutes: DataFrame) -> DataFrame:
    """Split each participant's minute heart rates into two groups by isodata thresholding.

    The threshold starts at the mean and moves to the midpoint of the two group means until the
    split converges. Only the heart-rate histogram is needed. A participant has at most one distinct
    rate per calendar minute, and usually far fewer, so the iteration fits in a single task.
    """
    histogram = drop_missing(minutes, "hr").groupBy(PARTICIPANT, "hr").count()
    return histogram.groupBy(PARTICIPANT).applyInPandas(_fit_isodata_threshold, _SCHEMA)


def _fit_isodata_threshold(key: tuple, levels: pd.DataFrame) -> pd.DataFrame:
    levels = levels.sort_values("hr")
    rates = levels["hr"].to_numpy()
    counts = levels["count"].to_numpy()
    n_minutes = counts.sum()
    if len(rates) == 1:
        return pd.DataFrame([(*key, n_minutes, rates[0], rates[0], None, n_minutes)])
    threshold = np.average(rates, weights=counts)
    seen_splits = set()
    while True:
        # Clip so floating-point rounding cannot empty a group when rates are nearly identical.
        split = np.clip(
            np.searchsorted(rates, threshold, side="right"), 1, len(rates) - 1
        )
        low_mean = np.average(rates[:split], weights=counts[:split])
        high_mean = np.average(rates[split:], weights=counts[split:])
        threshold = (low_mean + high_mean) / 2
        if split in seen_splits:
            return pd.DataFrame(
                [
                    (
                        *key,
                        n_minutes,
                        threshold,
                        low_mean,
                        high_mean,
                        counts[:split].sum(),
                    )
                ]
            )
        seen_splits.add(split)
