"""Test models against exact solutions, simulated ground truth and held-out data."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pulsegrid.errors import ConvergenceWarning
from pulsegrid.models import (
    bootstrap,
    clustering,
    crossfit,
    effects,
    imputation,
    thresholds,
)
from pulsegrid.models.latent_states import (
    StateModel,
    fit_state_model,
    build_symbol_sequences,
)
from pulsegrid.queries import models
from pulsegrid.queries.definitions import render_definition_sql
from pulsegrid.queries.inputs import load_minute_table, load_observations
from pulsegrid.schema import DAY_KEY, MAIN_FEATURES, PARTICIPANT
from tests.builders import collect_sorted_rows
from tests.compare import to_sorted_pandas, data_folder, run_sql


def to_spark_df(spark, table: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(table, preserve_index=False))


def simulate_daily_features(n_participants, n_days, stagger_days=0):
    """Generate synthetic features with shared participant and participant-day random effects."""
    rng = np.random.default_rng(2)
    participant_idx, day_idx = np.divmod(np.arange(n_participants * n_days), n_days)
    shared_effect = rng.normal(0, 8, n_participants)[participant_idx] + rng.normal(
        0, 3, len(participant_idx)
    )
    dates = [
        date(2024, 1, 1) + timedelta(int(offset))
        for offset in day_idx + participant_idx * stagger_days
    ]
    features = {
        name: 70 + shared_effect + rng.normal(0, 2, len(participant_idx))
        for name in MAIN_FEATURES
    }
    return pd.DataFrame(
        {PARTICIPANT: participant_idx.astype(str), "date": dates, **features}
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def assert_folds_assigned_by_id(predictions):
    folds = predictions.groupby(PARTICIPANT)["fold"].unique()
    assert [list(assigned) for assigned in folds] == [
        [rank % 3] for rank in range(len(folds))
    ]


@pytest.mark.parametrize("size", [(30, 6, 3), (3, 3, 1)])
def test_fixed_effects_match_least_squares(spark, size):
    days = simulate_daily_features(*size).sample(frac=0.9, random_state=1)
    days.iloc[0, :2] = ["alone", date(2030, 1, 1)]
    result = to_sorted_pandas(
        effects.fit_participant_date_effects(to_spark_df(spark, days))
    )
    design = pd.get_dummies(result[list(DAY_KEY)]).to_numpy(float)
    expected = design @ np.linalg.lstsq(design, result["hr_mean_24hr"])[0]
    assert len(result) == len(days)
    assert result["fitted"].to_numpy() == pytest.approx(expected, abs=1e-3)


def test_hr_threshold_converges_between_low_and_high_groups(spark):
    heart_rates = {
        "wide": [50, 52, 55, 55, 60, 64, 66, 70, 120],
        "narrow": [60, 80],
        "flat": [70.1] * 3,
    }
    rows = [
        (participant, float(hr))
        for participant, values in heart_rates.items()
        for hr in values
    ]
    minutes_df = spark.createDataFrame(rows, "participant_id string, hr double")
    thresholds_df = thresholds.personal_hr_threshold(minutes_df)
    assert collect_sorted_rows(
        thresholds_df, PARTICIPANT, "threshold", "high_mean", "n_low"
    ) == [
        ("flat", 70.1, None, 3),
        ("narrow", 70, 80, 1),
        ("wide", 89.5, 120, 8),
    ]


def test_bucket_sample_counts_sum_to_cohort_size():
    counts = np.array(
        [
            bootstrap.sample_bucket_counts(range(13, 61), n, 10, 4000, [0])
            for n in range(1, 7)
        ]
    )
    assert set(counts.sum(axis=0)) == {48}
    assert counts.mean(axis=1) == pytest.approx([7, 10, 10, 10, 10, 1], abs=0.15)


def test_bucketed_bootstrap_matches_direct_resampling(spark):
    days = simulate_daily_features(12, 10).sample(frac=0.6, random_state=1)
    days.loc[days[PARTICIPANT] != "3", "stress_mean_24hr"] = None
    result = bootstrap.bootstrap_cohort_means(
        to_spark_df(spark, days), bucket_size=8
    ).toArrow()
    shuffled_df = to_spark_df(spark, days[::-1]).repartition(5)
    shuffled_result = bootstrap.bootstrap_cohort_means(shuffled_df, bucket_size=8)
    assert to_sorted_pandas(shuffled_result).equals(to_sorted_pandas(result))

    feature_stats = result.to_pandas().set_index("feature")
    totals = days.groupby(PARTICIPANT)["hr_mean_24hr"].agg(["sum", "count"]).to_numpy()
    sums = totals[
        np.random.default_rng(0).integers(len(totals), size=(50_000, len(totals)))
    ].sum(axis=1)
    means = sums[:, 0] / sums[:, 1]
    hr_stats = feature_stats.loc["hr_mean_24hr"]
    assert hr_stats["mean"] == pytest.approx(days["hr_mean_24hr"].mean())
    assert hr_stats.std_error == pytest.approx(means.std(), rel=0.05)
    tail_probs = [(means < hr_stats.ci_low).mean(), (means > hr_stats.ci_high).mean()]
    assert tail_probs == pytest.approx([0.025, 0.025], abs=0.01)
    stress = feature_stats.loc["stress_mean_24hr"]
    assert (stress.std_error, stress.ci_low, stress.ci_high) == (
        0,
        stress["mean"],
        stress["mean"],
    )


def test_clustering_converges_and_is_deterministic(spark):
    profiles_df = clustering.build_day_profiles(
        load_observations(spark, data_folder("sf0.1"))
    )
    days = to_sorted_pandas(clustering.cluster_day_profiles(profiles_df))
    points = np.stack(days["profile"])
    labels = days["cluster"].to_numpy(int)
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert points.sum(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == labels).all()
    assert days["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert (days["distance"] ** 2).sum() <= 0.85 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    shuffled_result = to_sorted_pandas(
        clustering.cluster_day_profiles(profiles_df.repartition(5))
    )
    assert list(shuffled_result["cluster"]) == list(labels)


@pytest.mark.parametrize("n_distinct", [2, 5])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, n_distinct):
    peak_hours = [0] * 50 + list(range(n_distinct))
    days = simulate_daily_features(1, len(peak_hours))[list(DAY_KEY)].rename(
        columns={"date": "date_local"}
    )
    profiles_df = to_spark_df(spark, days.assign(profile=list(np.eye(24)[peak_hours])))
    clusters = to_sorted_pandas(clustering.cluster_day_profiles(profiles_df))["cluster"]
    assert set(clusters) == set(range(min(n_distinct, 4)))


def test_cross_fit_does_not_leak_held_out_labels(spark):
    rows = [(participant, float(x), x > 4) for participant in "ab" for x in range(10)]
    inverted_rows = [("c", float(x), x <= 4) for x in range(10)] * 9
    examples_df = spark.createDataFrame(rows + inverted_rows, [PARTICIPANT, "x", "y"])
    predictions = to_sorted_pandas(
        crossfit.cross_fit(examples_df, ["x"], "y", "p", untrained=0.5)
    )
    held_out = predictions[predictions[PARTICIPANT] == "c"]
    assert area_under_curve(held_out["y"], held_out["p"]) == 0
    single_fold_df = crossfit.cross_fit(
        examples_df.where("participant_id = 'a'"), ["x"], "y", "p", 0.5
    )
    assert set(to_sorted_pandas(single_fold_df)["p"]) == {0.5}


def test_predicts_sleep_for_held_out_participants(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    predictions = to_sorted_pandas(
        models.learn_sleep_from_diary(spark, data_dir, str(tmp_path))
    )
    expected = to_sorted_pandas(
        run_sql(render_definition_sql("diary_minutes"), data_dir)
    )
    pd.testing.assert_frame_equal(predictions[expected.columns], expected)
    assert_folds_assigned_by_id(predictions)
    auc = area_under_curve(predictions["diary_asleep"], predictions["p_sleep"])
    reported_auc = pd.read_parquet(tmp_path / "sleep_model_quality.parquet").set_index(
        "method"
    )["auc"]
    assert auc >= 0.9
    assert reported_auc["learnt model"] == pytest.approx(auc, abs=0.005)
    assert reported_auc["learnt model"] > reported_auc["fixed rule"]


def test_predicts_stress_for_held_out_participants(spark, tmp_path):
    predictions = to_sorted_pandas(
        models.learn_stress_from_heart(spark, data_folder("sf0.01"), str(tmp_path))
    )
    rmse = np.sqrt(
        ((predictions["stress_estimate"] - predictions["stress_mean"]) ** 2).mean()
    )
    assert_folds_assigned_by_id(predictions)
    assert predictions["stress_estimate"].between(1, 100).all()
    assert rmse <= 0.8 * predictions["stress_mean"].std()
    metrics = pd.read_parquet(tmp_path / "stress_model_quality.parquet")
    assert metrics["rmse"].item() == pytest.approx(rmse)


def test_forecasts_valid_days_for_held_out_participants(spark):
    data_dir = data_folder("sf0.1")
    predictions = to_sorted_pandas(models.forecast_valid_day(spark, data_dir))
    calendar = to_sorted_pandas(
        run_sql(render_definition_sql("wear_calendar"), data_dir)
    )
    after_first_day = calendar["study_day"] > 0
    assert list(predictions["valid_day"]) == list(
        calendar["pct"][after_first_day] >= 70
    )
    assert list(predictions["previous_pct"]) == pytest.approx(
        list(calendar["pct"].shift()[after_first_day])
    )
    assert_folds_assigned_by_id(predictions)
    assert area_under_curve(predictions["valid_day"], predictions["p_valid"]) >= 0.65


def test_forward_backward_matches_brute_force_enumeration():
    model = StateModel.starting_point()
    symbols = np.array([3, 200, 170, 335, 20])
    likelihoods = model.likelihoods()[symbols]
    paths = np.array(list(product(range(3), repeat=len(symbols))))
    weights = model.initial[paths[:, 0]] * likelihoods[
        np.arange(len(symbols)), paths
    ].prod(axis=1)
    weights *= model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
    posteriors, transition_counts, log_likelihood = model.smooth(
        np.append(symbols, [-1, -1])[:, None]
    )
    expected = [np.bincount(states, weights) / weights.sum() for states in paths.T]
    assert posteriors[: len(symbols), 0] == pytest.approx(np.array(expected))
    assert transition_counts.sum() == pytest.approx(len(symbols) - 1)
    assert log_likelihood == pytest.approx(np.log(weights.sum()))


def test_latent_rest_state_matches_held_out_diaries(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    states = to_sorted_pandas(
        models.latent_sleep_states(spark, data_dir, str(tmp_path))
    )
    assert (
        len(states)
        == run_sql(render_definition_sql("minute_signals"), data_dir).num_rows
    )
    assert np.allclose(states[["p_rest", "p_active", "p_nonwear"]].sum(axis=1), 1)
    labelled = states.merge(
        to_sorted_pandas(run_sql(render_definition_sql("diary_minutes"), data_dir))
    )
    assert (
        (labelled["latent_state"] == "rest") == labelled["diary_asleep"]
    ).mean() >= 0.85
    transitions = pd.read_parquet(tmp_path / "latent_transitions.parquet")
    assert (transitions.query("from_state == to_state")["probability"] > 0.9).all()


def test_imputation_recovers_masked_values_with_calibrated_uncertainty(spark):
    truth = simulate_daily_features(60, 20)
    features = list(MAIN_FEATURES)
    masked = truth.copy()
    masked[features] = truth[features].mask(
        np.random.default_rng(4).random((len(truth), 4)) < 0.25
    )
    masked.loc[masked[PARTICIPANT].isin(["1", "2", "3"]), "hr_mean_24hr"] = None
    masked = masked[masked["date"] != date(2024, 1, 7)]
    imputed_df = imputation.impute_daily_features(
        to_spark_df(spark, masked), imputations=20
    )

    draws = to_sorted_pandas(imputed_df).groupby([*DAY_KEY, "feature", "imputed"])[
        "value"
    ]
    cell_stats = draws.agg(["mean", "std", "count"]).reset_index()
    cell_stats = cell_stats.merge(truth.melt(list(DAY_KEY), var_name="feature"))
    missing = cell_stats[cell_stats["imputed"]]
    observed = cell_stats[~cell_stats["imputed"]]
    errors = missing["mean"] - missing["value"]
    assert list(cell_stats["count"]) == [20] * truth[features].size
    assert len(observed) == masked[features].count().sum()
    assert np.allclose(observed["mean"], observed["value"])
    assert errors.std() < 0.4 * missing["value"].std()
    assert 0.88 < (errors.abs() < 2 * missing["std"]).mean() < 0.99

    pooled = to_sorted_pandas(imputation.pool_feature_means(imputed_df))
    participant_means = truth.groupby(PARTICIPANT)[features].mean()
    assert list(pooled["mean"]) == pytest.approx(
        list(participant_means.mean()), abs=0.3
    )
    assert list(pooled["std_error"]) == pytest.approx(
        list(participant_means.sem()), rel=0.1
    )


def test_imputation_adds_days_only_within_enrolment_and_keeps_out_of_range_days(spark):
    days = simulate_daily_features(8, 5)
    days.loc[0, "date"] = date(1970, 1, 1)
    daily_df = to_spark_df(spark, days)
    participant_filter = f"{PARTICIPANT} = '{days.loc[0, PARTICIPANT]}'"
    rates_df = imputation.compute_imputation_rates(
        imputation.impute_daily_features(daily_df)
    )
    assert collect_sorted_rows(
        rates_df.where(participant_filter), "n_days", "imputed_share"
    ) == [(5, 0)]

    enrolment_df = daily_df.selectExpr(
        PARTICIPANT, "DATE '2024-01-01' AS first_date", "DATE '2024-01-09' AS last_date"
    )
    rates_df = imputation.compute_imputation_rates(
        imputation.impute_daily_features(daily_df, enrolment=enrolment_df)
    )
    assert collect_sorted_rows(
        rates_df.where(participant_filter), "n_days", "imputed_share"
    ) == [(10, 0.5)]


@pytest.mark.parametrize(
    ("limit", "unfilled"), [(28, [29]), (27, [28, 29]), (None, [])]
)
def test_imputation_reports_unfilled_gaps(spark, limit, unfilled):
    days = simulate_daily_features(8, 3)
    is_first_participant = days[PARTICIPANT] == days.loc[0, PARTICIPANT]
    days.loc[is_first_participant, "date"] = [
        date(2024, 1, 1),
        date(2024, 1, 30),
        date(2024, 2, 29),
    ]
    daily_df = to_spark_df(spark, days)
    gaps_df = imputation.find_date_gaps(daily_df, limit).where("NOT is_filled")
    assert [n_days for (n_days,) in collect_sorted_rows(gaps_df, "n_days")] == unfilled
    imputed_df = imputation.impute_daily_features(daily_df, max_gap_days=limit)
    assert collect_sorted_rows(
        imputation.compute_imputation_rates(imputed_df), "max(n_days)"
    ) == [(60 - sum(unfilled),)]


def test_state_model_warns_on_non_convergence(spark):
    sequences = build_symbol_sequences(load_minute_table(spark, data_folder("sf0.001")))
    with pytest.warns(ConvergenceWarning):
        fit_state_model(sequences, max_iterations=1)
