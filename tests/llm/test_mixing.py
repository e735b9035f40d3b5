"""Tests for soft-membership mixing: held-out accuracy and token totals implied by the rates."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from pulsegrid.errors import ConvergenceWarning
from pulsegrid.llm import domains as domain_model
from pulsegrid.llm.mixing import mix_to_targets
from pulsegrid.session import materialize
from tests.llm.corpus import SCHEMA, collect_by_doc_id, make_documents, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for doc_id in range(900):
        lang = "de" if doc_id % 5 == 0 else "en"
        source = ("web", "web", "books", "spam")[doc_id % 4]
        rows.append(
            (doc_id, generate_text(doc_id, 1 + doc_id % 41, lang), lang, source, 0)
        )
    return materialize(spark.createDataFrame(rows, SCHEMA), "docs")


@pytest.fixture(scope="module")
def labels(docs):
    return docs.where("doc_id < 300").select("doc_id", col("lang").alias("domain"))


def test_expected_and_sampled_tokens_match_targets(docs, labels):
    domains = {"en": 1, "de": 1, "absent": 5}
    sources = {"web": 1, "books": 3}
    mixture = mix_to_targets(docs, labels, domains, sources, total_tokens=20_000)
    rows = mixture.rates.collect()
    assert mixture.converged and min(row.rate for row in rows) == 0
    held_out = [row for row in rows if row.doc_id >= 300]
    assert sum(row.domain == row.lang for row in held_out) > 0.97 * len(held_out)
    assert any(0.1 < row.posteriors["de"] < 0.9 for row in held_out)

    for domain in ("en", "de"):
        expected = sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        assert expected == pytest.approx(10_000, rel=0.005)
    for source, target in {"web": 5000, "books": 15_000, "spam": 0}.items():
        expected = sum(row.rate * row.n_tokens for row in rows if row.source == source)
        assert expected == pytest.approx(target, abs=50)
    assert mixture.totals.where("abs(expected - target) > 50").isEmpty()
    sampled = dict(mixture.sample().groupBy("lang").sum("n_tokens").collect())
    assert sampled == pytest.approx({"en": 10_000, "de": 10_000}, rel=0.06)


def test_rates_match_dense_projected_gradient_descent(docs, labels):
    domains = {"de": 0.5, "en": 0.5}
    sources = {"web": 0.25, "books": 0.75, "spam": 0}
    rows = mix_to_targets(
        docs, labels, domains, sources, total_tokens=20_000
    ).rates.collect()
    posteriors = np.array([[row.posteriors[name] for name in domains] for row in rows])
    membership = np.hstack(
        [posteriors, [[row.source == name for name in sources] for row in rows]]
    )
    tokens = membership.T * [row.n_tokens for row in rows]
    targets = 20_000 * np.array([*domains.values(), *sources.values()])
    rates = np.ones(len(rows))
    while True:
        prev_totals = tokens @ rates
        rates = np.maximum(
            rates - 2 / 3 * membership @ ((prev_totals - targets) / tokens.sum(axis=1)),
            0,
        )
        delta = abs(tokens @ rates - prev_totals)
        if max(delta[:2].sum(), delta[2:].sum()) / 2 <= 1e-4 * 20_000:
            break
    assert [row.rate for row in rows] == pytest.approx(list(rates), abs=1e-9)


def test_domain_ties_are_broken_by_name_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(domain_model, "MAX_BROADCAST_VALUES", 0)
    labels = spark.createDataFrame(
        [(0, "zeta"), (1, "alpha")], "doc_id long, domain string"
    )
    rates = mix_to_targets(make_documents(spark, [generate_text(0)] * 2), labels).rates
    assert collect_by_doc_id(rates, "(domain, posteriors.zeta)") == [("alpha", 0.5)] * 2


def test_natural_distribution_samples_each_document_once(docs, labels):
    rates = mix_to_targets(docs, labels, domain_weights=1, source_weights=1).rates
    assert rates.select("n_copies").distinct().collect() == [(1,)]


def test_warns_on_non_convergence_and_raises_without_valid_target(docs, labels):
    with pytest.warns(ConvergenceWarning):
        assert not mix_to_targets(docs, labels, max_steps=1).converged
    with pytest.raises(ValueError, match="needs some"):
        mix_to_targets(docs, labels, {"absent": 1})


def test_high_cardinality_sources_are_weighted_individually(spark):
    sources = [*(f"site {i}" for i in range(2500)), *["hot"] * 1500, None, ""]
    rows = [
        (doc_id, generate_text(doc_id, 4), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    empty_labels = spark.createDataFrame([], "doc_id long, domain string")
    weights = {"hot": 4, "site 999": 3, None: 2, "": 1}
    mixture = mix_to_targets(
        docs, empty_labels, source_weights=weights, total_tokens=1000
    )
    source_totals = (
        mixture.rates.selectExpr("source", "rate * n_tokens AS tokens")
        .groupBy("source")
        .sum()
    )
    expected = {source: 100 * weights.get(source, 0) for source in sources}
    assert mixture.converged and dict(source_totals.collect()) == pytest.approx(
        expected, abs=0.5
    )
    assert mixture.totals.where("kind = 'source'").count() == len(expected)
