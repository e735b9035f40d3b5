"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from pulsegrid.operators import beats, daily, episodes, minutes, quality, sleep
from pulsegrid.operators.clean import add_times, dedupe_observations
from pulsegrid.queries.inputs import load_observations
from pulsegrid.schema import LOAD_ORDER, READING_KEY
from pulsegrid.sources.tables import read_table
from tests.builders import HEART_RATE
from tests.compare import data_folder


@pytest.fixture(scope="module")
def observations(spark):
    return load_observations(spark, data_folder("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "summarise",
    [
        daily.daily_simple,
        daily.daily_steps,
        beats.daily_hrv,
        beats.hrv_five_minute,
        minutes.observed_minutes,
    ],
)
def test_summaries_reshuffle_raw_rows_only_for_ordering(
    observations, plan_of, summarise
):
    plan = plan_of(summarise(observations))
    n_aggregate_shuffles = len(re.findall(r"Exchange.*\n.*partial_", plan))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") - n_aggregate_shuffles == (
        2 if "hrv" in summarise.__name__ else 1
    )


def test_skewed_day_does_not_change_plan(spark, observations, awkward_study, plan_of):
    skewed_df = load_observations(spark, awkward_study)
    baseline_nodes, skewed_nodes = (
        re.findall("FileScan|Exchange|Union", plan_of(daily.daily_features(df)))
        for df in (observations, skewed_df)
    )
    assert baseline_nodes == skewed_nodes


def test_dedupe_observations_is_lazy(spark, awkward_study):
    readings_df = read_table(spark, awkward_study, "readings")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    dedupe_observations(readings_df)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("planning") == []


@pytest.mark.parametrize("clock", ["utc", "local"])
def test_daily_beats_scans_once_for_utc_and_local_time(observations, plan_of, clock):
    assert plan_of(beats.daily_beats(observations, clock=clock)).count("FileScan") == 1


def test_coverage_without_duplicate_check_shuffles_only_partial_aggregates(
    spark, plan_of
):
    readings_df = add_times(read_table(spark, data_folder("sf0.001"), "readings"))
    plan = plan_of(quality.qc_coverage(readings_df, look_for_repeats=False))
    assert plan.count("Exchange") == len(re.findall(r"Exchange.*\n.*partial_", plan))


def test_summary_pushes_down_sensor_filter_and_prunes_columns(observations, plan_of):
    plan = plan_of(daily.daily_hr(observations), "formatted")
    assert f"EqualTo(data_type,{HEART_RATE})" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {*READING_KEY, *LOAD_ORDER, "beats_per_minute"}


def test_partial_dedupe_runs_before_shuffle(spark, awkward_study, plan_of):
    plan = plan_of(load_observations(spark, awkward_study))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "operator",
    [
        daily.daily_features,
        beats.bbi_source_agreement,
        episodes.stress_episodes,
        quality.recording_gaps,
        lambda df: episodes.activity_bouts(minutes.observed_minutes(df)),
        lambda df: sleep.daily_state_summary(
            sleep.score_observed_nights(minutes.observed_minutes(df))
        ),
        lambda df: sleep.period_summary(
            sleep.state_runs(sleep.score_observed_nights(minutes.observed_minutes(df)))
        ),
    ],
)
def test_sequence_operators_avoid_joins_python_udfs_and_single_partition(
    observations, plan_of, operator
):
    plan = plan_of(operator(observations))
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow|SinglePartition", plan)
