"""Resample a corpus to match target weights for its sources and classifier-predicted domains.

Each document has exactly one source, but its domain membership is a posterior distribution, so
sampling rates cannot be set per group. They are fitted instead: projected gradient descent finds
nonnegative document rates whose expected token totals match all targets in the least-squares sense.

There may be as many sources as documents, so per-source totals are never collected to the driver.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lit,
    map_from_arrays,
    nvl2,
    sequence,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pulsegrid.errors import ConvergenceWarning
from pulsegrid.llm.documents import (
    DOC_KEY,
    stored,
    uniform_draw,
    with_results,
    to_working_rows,
)
from pulsegrid.llm.domains import fit_domain_classifier

# Weights by name, or an exponent on each group's token total: 1 keeps the mix, 0 makes it uniform.
Weights = Mapping[str | None, float] | float

# The source and domain terms each contribute a curvature of at most 1 to the scaled problem.
_STEP_SIZE = 2 / 3
_STEPS_PER_TABLE = 10
_MEMBER_KEY = [*DOC_KEY, "source_key"]
_SOURCE_COLUMNS = ["source_key", "name", "available", "target", "previous"]


@dataclass(frozen=True)
class Mixture:
    """Per-row sampling ``rates`` and the available, target and expected token ``totals``."""

    rates: DataFrame
    totals: DataFrame
    converged: bool

    def sample(self) -> DataFrame:
        """Repeat each row ``n_copies`` times, adding a 1-based ``copy`` index."""
        sampled = self.rates.where("n_copies > 0")
        return sampled.withColumn("copy", explode(sequence(lit(1), "n_copies")))


def mix_to_targets(
    docs: DataFrame,
    labels: DataFrame,
    domain_weights: Weights = 0.5,
    source_weights: Weights = 0.5,
    total_tokens: float | None = None,
    max_labels: int = 20_000,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 1,
) -> Mixture:
    """Fit sampling rates for ``docs``, which must also have a ``source`` column.

    The classifier is trained on at most ``max_labels`` rows of ``labels`` (``doc_id``, ``domain``).
    Weights are scaled to ``total_tokens``, which defaults to the corpus word count. Groups with no
    tokens are ignored, and groups with no weight get a target of zero. Null sources are grouped
    under the name None. Conflicting targets are matched as closely as possible. Fitting stops when
    a step moves at most a ``tolerance`` fraction of all tokens between domains or between sources,
    or with a warning after ``max_steps``.

    Each row gets ``n_tokens``, its ``posteriors``, its most likely ``domain``, its ``rate``, and
    ``n_copies``, the stochastically rounded rate. Ties between domains go to the first by name.
    Texts that are null or have no words use the priors as posteriors and do not affect any total.
    Duplicate rows all count. See `pulsegrid.llm.documents` for how ids, other columns and empty
    input are handled.
    """
    source = col("source").cast("string")
    rows = to_working_rows(docs, source_key=xxhash64(source), name=source)
    classifier = fit_domain_classifier(docs, labels, max_labels)
    domains = list(classifier.log_priors)
    memberships = classifier.memberships(rows, _MEMBER_KEY).withColumn("rate", lit(1.0))
    memberships = fitted = stored(memberships, "memberships")

    source_names = rows.select("source_key", "name").distinct()
    sources = _expected_tokens(memberships, ["source_key"], len(domains)).join(
        source_names, "source_key"
    )
    sources = stored(sources.withColumn("available", col("expected")), "sources")
    source_weight = _source_weight(source_weights)
    available, total_source_weight = _sum_over_sources(
        sources, len(domains), source_weight
    )
    budget = float(available.sum() if total_tokens is None else total_tokens)
    weight_by_domain = _domain_weights(domain_weights, domains, available)
    _check_weights(domain_weights, weight_by_domain.sum(), available.sum(), "domain")
    _check_weights(source_weights, total_source_weight, available.sum(), "source")
    targets = budget * weight_by_domain / (weight_by_domain.sum() or 1)
    sources = sources.withColumn(
        "target", budget * source_weight / (total_source_weight or 1)
    )

    expected = available
    converged = False
    updates = {}
    source_update = _STEP_SIZE * expr("(expected - target) / greatest(available, 1)")
    source_change = expr("abs(expected - previous)")
    for step in range(1, max_steps + 1):
        updates[f"move_{step}"] = (
            _STEP_SIZE * (expected - targets) / np.maximum(available, 1)
        )
        sources = sources.withColumns(
            {f"move_{step}": source_update, "previous": col("expected")}
        )
        sources = sources.select(*_SOURCE_COLUMNS, *updates)
        fitted = _apply_gradient_steps(memberships.join(sources, "source_key"), updates)
        sources = stored(
            _expected_tokens(fitted, sources.columns, len(domains)), "sources"
        )
        previous = expected
        expected, total_source_change = _sum_over_sources(
            sources, len(domains), source_change
        )
        # Divide by 2 because moving a token between groups changes both totals.
        tokens_moved = max(abs(expected - previous).sum(), total_source_change) / 2
        if converged := bool(tokens_moved <= tolerance * budget):
            break
        if len(updates) == _STEPS_PER_TABLE:
            memberships = stored(fitted.select(memberships.columns), "rates")
            updates = {}
    else:
        warnings.warn(
            f"The rates still move after {max_steps} steps", ConvergenceWarning, 2
        )

    posteriors = col("posteriors")
    rate = col("rate")
    top_domain_index = array_position(posteriors, array_max(posteriors)).cast("int")
    rates = rows.join(fitted.select(memberships.columns), _MEMBER_KEY).withColumns(
        {
            "domain": element_at(lit(domains), top_domain_index),
            "posteriors": map_from_arrays(lit(domains), posteriors),
            "n_copies": floor(rate + uniform_draw(seed)),
        }
    )
    domain_totals = np.stack([available, targets, expected], axis=1).tolist()
    totals = docs.sparkSession.createDataFrame(
        [("domain", name, *values) for name, values in zip(domains, domain_totals)],
        "kind string, name string, available double, target double, expected double",
    )
    totals = totals.union(
        sources.withColumn("kind", lit("source")).select(totals.columns)
    )
    result_columns = ("n_tokens", "posteriors", "domain", "rate", "n_copies")
    return Mixture(with_results(docs, rates, *result_columns), totals, converged)


def _domain_weights(
    weights: Weights, names: list[str], tokens: np.ndarray
) -> np.ndarray:
    if isinstance(weights, Mapping):
        return np.array([weights.get(name, 0.0) for name in names]) * (tokens > 0)
    return tokens**weights * (tokens > 0)


def _source_weight(weights: Weights) -> Column:
    name, tokens = col("name"), col("available")
    if isinstance(weights, Mapping):
        weight_by_name = {
            key: float(value) for key, value in weights.items() if key is not None
        }
        keys = lit(list(weight_by_name))
        values = lit(list(weight_by_name.values()))
        lookup = map_from_arrays(
            keys.cast("array<string>"), values.cast("array<double>")
        )
        weight = nvl2(name, try_element_at(lookup, name), lit(weights.get(None, 0.0)))
    else:
        weight = tokens**weights
    return coalesce(when(tokens > 0, weight), lit(0.0))


def _check_weights(
    weights: Weights, total_weight: float, n_tokens: float, kind: str
) -> None:
    has_negative = isinstance(weights, Mapping) and min(weights.values(), default=0) < 0
    if has_negative or (n_tokens and not total_weight):
        raise ValueError(
            f"Weights must not be negative, and a {kind} with tokens needs some"
        )


def _expected_tokens(
    memberships: DataFrame, source_columns: list[str], n_domains: int
) -> DataFrame:
    """Sum each source's expected tokens at current rates: ``by_domain`` and total ``expected``."""
    tokens = expr("rate * n_rows * n_tokens")
    by_domain = (F.sum(tokens * col("posteriors")[i]) for i in range(n_domains))
    return memberships.groupBy(*source_columns).agg(
        array(*by_domain).alias("by_domain"), F.sum(tokens).alias("expected")
    )


def _sum_over_sources(
    sources: DataFrame, n_domains: int, metric: Column
) -> tuple[np.ndarray, float]:
    """Return the expected tokens per domain and the sum of ``metric`` across all sources."""
    values = [*(col("by_domain")[i] for i in range(n_domains)), metric]
    *by_domain, metric_sum = sources.agg(
        *(zeroifnull(F.sum(value)) for value in values)
    ).first()
    return np.array(by_domain), metric_sum


def _apply_gradient_steps(
    memberships: DataFrame, updates: Mapping[str, np.ndarray]
) -> DataFrame:
    """Apply projected gradient steps to every document, clipping rates at zero after each step.

    ``updates`` maps the name of each step's source update column to its per-domain updates.
    """
    for source_update_col, domain_updates in updates.items():
        domain_terms = (
            col("posteriors")[i] * update
            for i, update in enumerate(domain_updates.tolist())
        )
        update = sum(domain_terms, col(source_update_col))
        memberships = memberships.withColumn(
            "rate", greatest(col("rate") - update, lit(0.0))
        )
    return memberships
