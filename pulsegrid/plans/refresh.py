"""Incrementally refresh a study's summary tables from its observations.

Affected days are recomputed from their observations. Sleep is rescored for the affected nights and
stored as per-night state runs; periods are then renumbered from those runs alone.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lit,
    unix_date,
    when,
)

from pulsegrid.functions.frames import next_non_null, previous_non_null
from pulsegrid.functions.time import DAY_MS, MINUTE_MS, date_of
from pulsegrid.operators.beats import daily_beats
from pulsegrid.operators.clean import drop_missing, filter_valid_time
from pulsegrid.operators.combine import (
    semi_join,
    day_hash_bucket,
    anti_join,
    split_by_day_buckets,
    union_by_name,
)
from pulsegrid.operators.daily import daily_features, daily_simple
from pulsegrid.operators.minutes import GRID_RULE, build_minute_table
from pulsegrid.operators.sleep import (
    period_summary,
    state_runs,
    state_totals,
    score_observed_nights,
)
from pulsegrid.plans.study import Study
from pulsegrid.schema import DAY_KEY, PARTICIPANT, TIME, WEAR_MINUTES
from pulsegrid.sensors import BEATS, Sensor
from pulsegrid.session import run_concurrently, materialize
from pulsegrid.sources.store import KeyedTable

DAILY_SUMMARIES = {
    "daily_all": daily_features,
    "daily_all_simple": daily_simple,
    "daily_beats": lambda observations, sensors: daily_beats(
        observations, sensors.beats
    ),
}
SLEEP_SUMMARIES = ("period_summary", "daily_state_summary")
SUMMARIES = (*DAILY_SUMMARIES, *SLEEP_SUMMARIES)
MAIN_SUMMARIES = ("daily_all", "period_summary")


def refresh_summaries(
    study: Study, outcomes: DataFrame, create: Collection[str] = ()
) -> None:
    """Refresh the study's existing `SUMMARIES` and backfill any new ones named in ``create``.

    ``outcomes`` is the result of the merge or retraction that changed the observations.
    """
    if unknown := set(create).difference(SUMMARIES):
        raise ValueError(f"There is no summary named {', '.join(sorted(unknown))}")
    targets = {
        name for name in SUMMARIES if name in create or study.table(name).exists()
    }
    changed = outcomes.where("outcome != 'kept'")
    sensors = study.sensors

    def refresh_daily(name: str) -> None:
        summarise = partial(DAILY_SUMMARIES[name], sensors=sensors)
        refresh_days(
            study.table(name), study.observations, changed, summarise, sensors.beats
        )

    jobs = [
        partial(refresh_daily, name) for name in targets.intersection(DAILY_SUMMARIES)
    ]
    if sleep_targets := targets.intersection(SLEEP_SUMMARIES):
        jobs.append(partial(_refresh_sleep, study, changed, sleep_targets))
    with study.manifest.atomic():
        study.remember_sensors()
        run_concurrently(study.spark, *jobs)


def build_derived_tables(study: Study, observations: DataFrame) -> dict[str, DataFrame]:
    """Build rows for each existing derived table from the full history of some participants."""
    table_names = study.derived_table_names()
    tables = {
        name: summarise(observations, sensors=study.sensors)
        for name, summarise in DAILY_SUMMARIES.items()
        if name in table_names
    }
    if "state_runs" in table_names:
        runs = materialize(_compute_state_runs(observations), "runs")
        tables |= {
            "record_ends": _compute_record_bounds(observations),
            "state_runs": runs,
            "period_summary": period_summary(runs),
            "daily_state_summary": state_totals(runs),
        }
    return {name: tables[name] for name in table_names}


def refresh_days(
    daily: KeyedTable,
    observations: KeyedTable,
    changed: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    beat_sensor: Sensor = BEATS,
) -> None:
    """Recompute the UTC participant-days that the ``changed`` reading keys can affect.

    ``summarise`` aggregates observations into the daily table, which has a ``date`` column.
    Affected days that it no longer returns are deleted.
    """
    if not daily.exists():
        daily.rewrite(summarise(observations.read()))
        return
    stored = daily.read(daily.buckets_of(changed))
    days = materialize(_find_days_to_recompute(stored, changed, beat_sensor), "days")
    affected_days = days.where("affected").select(*DAY_KEY)
    input_rows = read_observations_for_days(observations, days.select(*DAY_KEY))
    daily.replace(affected_days, semi_join(summarise(input_rows), affected_days))


def read_observations_for_days(observations: KeyedTable, days: DataFrame) -> DataFrame:
    """Read observations for the given UTC participant-days, scanning only their partitions.

    Filtering by hash bucket avoids a shuffle, but may also return a few extra complete days.
    """
    day_starts = days.withColumn(TIME, unix_date("date").cast("long") * DAY_MS)
    partition_rows = observations.read(observations.partitions_of(day_starts))
    return split_by_day_buckets(partition_rows, day_starts.select(day_hash_bucket()))[0]


def _find_days_to_recompute(
    stored: DataFrame, changed: DataFrame, beat_sensor: Sensor
) -> DataFrame:
    """Return the days to recompute, flagged as ``affected``, and the days they depend on.

    Wear time for a day with beats depends on the next such day, regardless of the gap. Changed
    beats therefore affect the previous beat day, and an affected day needs the next one as input.
    """
    dated_changes = changed.withColumn("date", date_of(TIME))
    if WEAR_MINUTES not in stored.columns:
        return dated_changes.select(*DAY_KEY, lit(True).alias("affected")).distinct()
    is_new = col("is_new")
    has_beats = col("has_beats")
    stored_beat_days = drop_missing(stored, WEAR_MINUTES).select(
        *DAY_KEY, lit(True).alias("has_beats")
    )
    changed_days = dated_changes.select(
        *DAY_KEY, beat_sensor.recorded().alias("has_beats"), lit(True).alias("is_new")
    )
    window = Window.partitionBy(PARTICIPANT).orderBy("date")
    is_affected = is_new | (has_beats & next_non_null("gains_beats", window))
    follows_affected = previous_non_null(when(has_beats, col("affected")), window)
    return (
        union_by_name([stored_beat_days, changed_days])
        .groupBy(*DAY_KEY)
        .agg(
            (count(is_new) > 0).alias("is_new"),
            bool_or(has_beats).alias("has_beats"),
            bool_or(when(has_beats, is_new.isNotNull())).alias("gains_beats"),
        )
        .withColumn("affected", coalesce(is_affected, lit(False)))
        .withColumn("needed", col("affected") | (has_beats & follows_affected))
        .where("needed")
        .select(*DAY_KEY, "affected")
    )


def _refresh_sleep(study: Study, changed: DataFrame, names: Collection[str]) -> None:
    """Refresh the state runs and the named sleep summaries.

    A late-arriving row can split or merge periods, renumbering all of that participant's later ones.
    """
    runs_table = study.table("state_runs")
    participants = materialize(
        filter_valid_time(changed).select(PARTICIPANT).distinct(), "participants"
    )
    nights = _refresh_runs(study, filter_valid_time(changed), participants)
    refresh_specs = {
        "period_summary": (period_summary, participants, runs_table.buckets_of),
        "daily_state_summary": (state_totals, nights, runs_table.partitions_of),
    }
    for name in names:
        table, (summarise, keys, find_partitions) = (
            study.table(name),
            refresh_specs[name],
        )
        if table.exists():
            table.replace(
                keys, summarise(semi_join(runs_table.read(find_partitions(keys)), keys))
            )
        else:
            table.rewrite(summarise(runs_table.read()))


def _refresh_runs(
    study: Study, changed: DataFrame, participants: DataFrame
) -> DataFrame | None:
    """Rescore the affected nights and return them, or return None after a full build.

    A changed row affects every night within its wear smoothing window. If it moves a record's
    first or last timestamp, it also changes the extent of the nights at the old and new bounds.
    """
    runs_table = study.table("state_runs")
    bounds_table = study.table("record_ends")
    if not runs_table.exists():
        all_observations = study.observations.read()
        run_concurrently(
            study.spark,
            lambda: runs_table.rewrite(_compute_state_runs(all_observations)),
            lambda: bounds_table.rewrite(_compute_record_bounds(all_observations)),
        )
        return None
    old_bounds = _explode_record_bounds(
        semi_join(
            bounds_table.read(bounds_table.buckets_of(participants)), participants
        )
    )
    new_bounds = materialize(
        _update_record_bounds(study.observations, old_bounds, changed), "record-ends"
    )
    bound_counts = (
        union_by_name([old_bounds, _explode_record_bounds(new_bounds)])
        .groupBy(PARTICIPANT, TIME)
        .count()
    )
    half_width_ms = GRID_RULE.wear_half_width * MINUTE_MS
    affected_dates = array(
        *(GRID_RULE.monitoring_date(f"{TIME} {sign} {half_width_ms}") for sign in "-+")
    )
    nights = materialize(
        union_by_name([changed, bound_counts.where("count = 1")])
        .select(PARTICIPANT, explode(affected_dates).alias("monitoring_date"))
        .distinct(),
        "nights",
    )
    calendar_dates = array(date_sub("monitoring_date", 1), "monitoring_date")
    days = nights.select(PARTICIPANT, explode(calendar_dates).alias("date"))
    # Add the record bounds as rows with null measures so the partial grid has the correct extent.
    rows = union_by_name(
        [
            read_observations_for_days(study.observations, days),
            _explode_record_bounds(new_bounds),
        ]
    )
    run_concurrently(
        study.spark,
        lambda: runs_table.replace(
            nights, semi_join(_compute_state_runs(rows), nights)
        ),
        lambda: bounds_table.replace(participants, new_bounds),
    )
    return nights


def _compute_state_runs(observations: DataFrame) -> DataFrame:
    return state_runs(score_observed_nights(build_minute_table(observations)))


def _update_record_bounds(
    observations: KeyedTable, old_bounds: DataFrame, changed: DataFrame
) -> DataFrame:
    """Return the new bounds of changed records, rescanning only those with a deleted bound."""
    is_deleted = col("outcome") == "deleted"
    stale_participants = semi_join(
        old_bounds, changed.where(is_deleted).select(PARTICIPANT, TIME)
    ).select(PARTICIPANT)
    bucket_bounds = _compute_record_bounds(
        observations.read(observations.buckets_of(stale_participants))
    )
    recomputed_bounds = _explode_record_bounds(
        semi_join(bucket_bounds, stale_participants)
    )
    return _compute_record_bounds(
        union_by_name(
            [
                anti_join(old_bounds, stale_participants),
                changed.where(~is_deleted),
                recomputed_bounds,
            ]
        )
    )


def _compute_record_bounds(rows: DataFrame) -> DataFrame:
    bounds = F.min(TIME).alias("first_ms"), F.max(TIME).alias("last_ms")
    return filter_valid_time(rows).groupBy(PARTICIPANT).agg(*bounds)


def _explode_record_bounds(bounds: DataFrame) -> DataFrame:
    timestamps = array_distinct(array("first_ms", "last_ms"))
    return bounds.select(PARTICIPANT, explode(timestamps).alias(TIME))
