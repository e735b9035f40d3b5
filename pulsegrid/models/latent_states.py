"""Hidden Markov model of minute-level signals, with rest, active and non-wear states.

Each minute is discretized into one bin per channel. Channels are independent given the state, and
missing readings do not affect the likelihood, so a low sampling rate is not misclassified as rest.
Each monitoring date is a separate sequence: Baum-Welch processes the dates in parallel, and only
the expected counts, a few dozen numbers, are collected to the driver in each iteration.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    size,
    struct,
)

from pulsegrid.errors import ConvergenceWarning
from pulsegrid.functions.time import minute_start
from pulsegrid.operators.minutes import GridRule, pack_nights
from pulsegrid.schema import PARTICIPANT
from pulsegrid.session import materialize, register_module_by_value

register_module_by_value(__name__)

LATENT_STATES = ("rest", "active", "nonwear")

# Upper bin edges for each channel: whether a pulse was detected in nearby minutes, zero crossings,
# heart rate relative to the participant's mean, and steps.
_BIN_EDGES = {
    "pulse": (0,),
    "movement": (10, 30, 60, 120),
    "heart_rate": (-12, -6, 0, 6, 15),
    "walking": (0, 30),
}
# Each channel has len(edges) + 1 bins, plus a final level for missing readings.
_LEVEL_COUNTS = tuple(len(edges) + 2 for edges in _BIN_EDGES.values())

# Heart rate may be sampled only every 15 minutes.
_PULSE_RADIUS_MINUTES = 8
# Pseudocount for the initial model, in minutes per state, to prevent zero probabilities.
_PRIOR_MINUTES = 10
_DATES_PER_CHUNK = 256


@dataclass(frozen=True)
class StateModel:
    """Initial, transition and per-channel emission probabilities of the hidden Markov model."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    @classmethod
    def starting_point(cls) -> "StateModel":
        """Build a rough initial model that ties rest to low bins and activity to high bins."""
        pulse_emissions = np.array([[0.01, 0.99], [0.01, 0.99], [0.99, 0.01]])
        slopes = np.array([[-1.0], [0.5], [0.0]])
        binned_emissions = [
            _normalize_weights(np.exp(slopes * np.arange(n_levels - 1)))
            for n_levels in _LEVEL_COUNTS[1:]
        ]
        return cls(
            np.full(3, 1 / 3),
            _normalize_weights(np.eye(3) + 0.005),
            (pulse_emissions, *binned_emissions),
        )

    def refitted(self, counts: np.ndarray) -> "StateModel":
        """Estimate a new model from `expected_counts` (M-step), using this one as a weak prior."""
        priors = (self.initial, self.transitions, *self.emissions)
        count_blocks = np.split(
            counts, np.cumsum([prior.size for prior in priors])[:-1]
        )
        initial, transitions, *emissions = (
            _normalize_weights(block.reshape(prior.shape) + _PRIOR_MINUTES * prior)
            for block, prior in zip(count_blocks, priors)
        )
        return StateModel(initial, transitions, tuple(emissions))

    def smooth(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward on a minute-by-sequence matrix of symbols, padded with -1.

        Returns per-minute state posteriors, expected transition counts and the log-likelihood.
        """
        likelihood = self.likelihoods()[symbols]
        forward = np.empty_like(likelihood)
        scale = np.empty((*symbols.shape, 1))
        predicted = self.initial
        for minute, minute_likelihood in enumerate(likelihood):
            joint = predicted * minute_likelihood
            scale[minute] = joint.sum(axis=1, keepdims=True)
            forward[minute] = joint / scale[minute]
            predicted = forward[minute] @ self.transitions
        likelihood /= scale
        backward = np.ones_like(forward)
        for minute in range(len(symbols) - 1, 0, -1):
            backward[minute - 1] = (
                likelihood[minute] * backward[minute]
            ) @ self.transitions.T
        has_next = symbols[1:] >= 0
        transition_counts = (
            forward[:-1][has_next].T
            @ (likelihood * backward)[1:][has_next]
            * self.transitions
        )
        return forward * backward, transition_counts, np.log(scale).sum()

    def expected_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a flat array of the log-likelihood followed by each parameter's expected count."""
        posteriors, transition_counts, log_likelihood = self.smooth(symbols)
        is_valid = symbols >= 0
        joint_counts = np.stack(
            [
                np.bincount(symbols[is_valid], posterior, np.prod(_LEVEL_COUNTS))
                for posterior in posteriors[is_valid].T
            ]
        ).reshape(-1, *_LEVEL_COUNTS)
        channel_axes = range(1, joint_counts.ndim)
        emission_counts = [
            joint_counts.sum(
                axis=tuple(axis for axis in channel_axes if axis != channel_axis)
            )[:, :-1]
            for channel_axis in channel_axes
        ]
        return np.concatenate(
            [
                log_likelihood,
                posteriors[0].sum(axis=0),
                transition_counts,
                *emission_counts,
            ],
            axis=None,
        )

    def likelihoods(self) -> np.ndarray:
        """Return the symbol-by-state likelihood matrix, with a final row of ones for padding."""
        table = np.ones((len(LATENT_STATES), 1))
        for emission in self.emissions:
            with_missing = np.pad(emission, [(0, 0), (0, 1)], constant_values=1)
            table = (table[:, :, None] * with_missing[:, None, :]).reshape(
                len(table), -1
            )
        return np.pad(table.T, [(0, 1), (0, 0)], constant_values=1)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the transition and emission probabilities as DataFrames keyed by table name."""
        transitions = [
            {
                "from_state": LATENT_STATES[a],
                "to_state": LATENT_STATES[b],
                "probability": p,
            }
            for (a, b), p in np.ndenumerate(self.transitions)
        ]
        emissions = [
            {
                "state": LATENT_STATES[state],
                "channel": channel,
                "up_to": float((*edges, np.inf)[level]),
                "probability": p,
            }
            for (channel, edges), emission in zip(_BIN_EDGES.items(), self.emissions)
            for (state, level), p in np.ndenumerate(emission)
        ]
        return {
            "latent_transitions": spark.createDataFrame(
                pa.Table.from_pylist(transitions)
            ),
            "latent_emissions": spark.createDataFrame(pa.Table.from_pylist(emissions)),
        }


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _iter_padded_chunks(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield size-limited chunks of nights, each with its padded minute-by-night symbol matrix."""
    pulse_stride = np.prod(_LEVEL_COUNTS[1:])
    for batch in batches:
        for start in range(0, len(batch), _DATES_PER_CHUNK):
            chunk = batch[start : start + _DATES_PER_CHUNK]
            symbols = np.full((chunk["pulse"].str.len().max(), len(chunk)), -1)
            for column, night in zip(symbols.T, chunk.itertuples()):
                has_pulse = np.frombuffer(night.pulse.encode(), np.uint8) == ord("1")
                levels = np.full(len(has_pulse), pulse_stride - 1)
                levels[night.places] = night.levels
                column[: len(has_pulse)] = has_pulse * pulse_stride + levels
            yield chunk, symbols


def build_symbol_sequences(minutes: DataFrame) -> DataFrame:
    """Pack minutes into nights of ``pulse`` flags and encoded ``levels`` for observed minutes."""
    baseline_hr = minutes.groupBy(PARTICIPANT).agg(avg("hr").alias("usual_hr"))
    channels = {
        "movement": col("zc"),
        "heart_rate": col("hr") - col("usual_hr"),
        "walking": col("steps"),
    }
    levels = lit(0)
    for name, value in channels.items():
        edges = _BIN_EDGES[name]
        bin_index = sum((value > edge).cast("int") for edge in edges)
        levels = levels * (len(edges) + 2) + coalesce(bin_index, lit(len(edges) + 1))
    binned_minutes = minutes.join(
        materialize(baseline_hr, "usual-hr"), PARTICIPANT, "left"
    ).select(PARTICIPANT, "minute", "wear_raw", levels.alias("levels"))
    any_pulse_rule = GridRule(
        _PULSE_RADIUS_MINUTES, wear_share=1 / (2 * _PULSE_RADIUS_MINUTES + 1)
    )
    sequences = pack_nights(binned_minutes, any_pulse_rule).select(
        PARTICIPANT,
        "first_minute",
        col("wear").alias("pulse"),
        "places",
        "observed.levels",
    )
    return materialize(sequences, "sequences", compact=True)


def fit_state_model(
    sequences: DataFrame, max_iterations: int = 30, tolerance: float = 1e-3
) -> StateModel:
    """Run Baum-Welch until the relative log-likelihood improvement is at most ``tolerance``.

    Nights with no readings are uninformative and are excluded. If the fit has not converged after
    ``max_iterations``, the latest model is returned with a warning.
    """
    prior = model = StateModel.starting_point()
    previous_log_likelihood = -np.inf
    for _ in range(max_iterations):
        totals = _run_e_step(sequences.where(size("places") > 0), model)
        if not len(totals):
            return model
        model = prior.refitted(totals[1:])
        if totals[0] - previous_log_likelihood <= tolerance * abs(totals[0]):
            return model
        previous_log_likelihood = totals[0]
    warnings.warn(
        f"The fit still improves after {max_iterations} steps", ConvergenceWarning, 2
    )
    return model


def _run_e_step(sequences: DataFrame, model: StateModel) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for _, symbols in _iter_padded_chunks(batches):
            counts = model.expected_counts(symbols)
            yield pd.DataFrame({"place": np.arange(len(counts)), "expected": counts})

    partial_counts = sequences.mapInPandas(
        compute_partial_counts, "place long, expected double"
    )
    totals = partial_counts.groupBy("place").agg(F.sum("expected")).collect()
    return np.array([total for _, total in sorted(totals)])


def decode_states(sequences: DataFrame, model: StateModel) -> DataFrame:
    """Return each minute's state posteriors, with the most probable state as ``latent_state``."""
    probability_cols = [f"p_{state}" for state in LATENT_STATES]

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, symbols in _iter_padded_chunks(batches):
            posteriors = model.smooth(symbols)[0].clip(max=1)
            lengths = list(enumerate(chunk["pulse"].str.len()))
            yield chunk[[PARTICIPANT, "first_minute"]].assign(
                **{
                    name: [
                        posteriors[:length, night_index, state]
                        for night_index, length in lengths
                    ]
                    for state, name in enumerate(probability_cols)
                }
            )

    schema = ", ".join(f"{name} array<double>" for name in probability_cols)
    most_probable = greatest(
        *(
            struct(col(name).alias("p"), lit(state).alias("state"))
            for name, state in zip(probability_cols, LATENT_STATES)
        )
    )
    return (
        sequences.mapInPandas(
            decode_batches, f"{PARTICIPANT} string, first_minute long, {schema}"
        )
        .select(PARTICIPANT, "first_minute", posexplode(arrays_zip(*probability_cols)))
        .select(PARTICIPANT, minute_start("first_minute + pos"), "col.*")
        .toDF(PARTICIPANT, "minute_ts", *probability_cols)
        .withColumn("latent_state", most_probable["state"])
    )
