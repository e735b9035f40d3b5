"""Daily heartbeat outlier removal by iterative sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pulsegrid.operators.clean import (
    add_analysis_date,
    filter_plausible,
    filter_valid_time,
)
from pulsegrid.schema import DAY_KEY, TIME
from pulsegrid.sensors import BEATS, Sensor
from pulsegrid.session import register_module_by_value

register_module_by_value(__name__)

_SCHEMA = (
    "participant_id string, date date, n_bbi long, n_rounds int, "
    "n_kept long, bbi_mean double, sdrr double, rmssd double"
)


def clip_beat_artifacts(
    observations: DataFrame, sensor: Sensor = BEATS, n_sigma: float = 3
) -> DataFrame:
    """Compute daily heart rate variability after sigma clipping until no outliers remain.

    The number of iterations varies by day, and each day holds few beats. The data is therefore
    shuffled once, and all iterations for a participant-day run within a single task.
    """

    def summarise_day(key: tuple, day_pdf: pd.DataFrame) -> pd.DataFrame:
        inliers, n_rounds = _sigma_clip(
            day_pdf["bbi"].to_numpy()[np.argsort(day_pdf[TIME].to_numpy())], n_sigma
        )
        sdrr = rmssd = None
        if len(inliers) > 1:
            sdrr = inliers.std(ddof=1)
            rmssd = np.sqrt(np.mean(np.diff(inliers) ** 2))
        return pd.DataFrame(
            [(*key, len(day_pdf), n_rounds, len(inliers), inliers.mean(), sdrr, rmssd)]
        )

    beats = add_analysis_date(filter_plausible(filter_valid_time(observations), sensor))
    return (
        beats.select(*DAY_KEY, TIME, "bbi")
        .groupBy(*DAY_KEY)
        .applyInPandas(summarise_day, _SCHEMA)
    )


def _sigma_clip(values: np.ndarray, n_sigma: float) -> tuple[np.ndarray, int]:
    """Return the inliers in input order and the number of iterations that removed outliers."""
    n_rounds = 0
    while len(values) > 1:
        is_outlier = np.abs(values - values.mean()) > n_sigma * values.std(ddof=1)
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        n_rounds = n_rounds + 1
    return values, n_rounds
