"""Rule-based sleep, wake and non-wear scoring per minute, and summaries of the resulting periods."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    try_divide,
)

from pulsegrid.functions.flags import (
    fill_gaps,
    continued_run_ids,
    flags_from_positions,
    keep_long_runs,
    runs_with_bounds,
    rolling_majority,
    run_ids,
    run_lengths,
    run_starts,
    split_runs,
)
from pulsegrid.functions.frames import running_count, is_run_start
from pulsegrid.functions.numeric import sum_or_zero
from pulsegrid.functions.sql import derive, alias_columns
from pulsegrid.functions.time import (
    DAY_MINUTES,
    MINUTE_MS,
    bucket,
    minute_start,
    window_start,
)
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.minutes import (
    GRID_RULE,
    GridRule,
    add_contiguous_spans,
    explode_night_spans,
    pack_nights,
    unpack_nights,
)
from pulsegrid.operators.moments import moments, pool_moments
from pulsegrid.operators.parcels import shuffle_and_dedupe_by_day, flag_group_starts
from pulsegrid.operators.sequences import compute_run_offsets
from pulsegrid.schema import LABEL_COLUMNS, NIGHT_KEY, PARTICIPANT, TIME
from pulsegrid.session import materialize, register_module_by_value

register_module_by_value(__name__)

SLEEP, WAKE, NONWEAR = STATES = ("sleep", "wake", "nonwear")

# Scoring stages from wear to sleep. A scored night stores each as a string of per-minute flags.
SLEEP_FLAGS = ("wear", "sleep_raw", "sleep_smooth", "sleep_bridge", "sleep")
_LABEL_FLAGS = ("wear_raw", *SLEEP_FLAGS)
_MINUTE_LABELS = (*_LABEL_FLAGS, "sleep_run_length", "period_id")
_RUN_STATISTICS = ("hr_moments", "zc_moments", "steps")


@dataclass(frozen=True)
class SleepRule:
    """Sleep scoring thresholds, in the order they are applied. Lengths are in minutes.

    A string value, where allowed, names a column that holds a per-night threshold.
    """

    max_zc: float | str = 50
    max_hr: float | str = 70
    smooth_half_width: int = 2
    smooth_share: float = 0.6
    max_gap: int = 10
    min_run: int | str = 20


SLEEP_RULE = SleepRule()


def score_nights(nights: DataFrame, rule: SleepRule = SLEEP_RULE) -> DataFrame:
    """Add `SLEEP_FLAGS` and ``states`` (the first letter of each minute's state) to each night.

    Worn, resting minutes (``sleep_raw``) are smoothed by majority vote (``sleep_smooth``), short
    gaps are filled (``sleep_bridge``), and runs that meet the minimum length become ``sleep``.
    Non-wear takes precedence over sleep.
    """
    candidate_positions = f"""
        array_compact(zip_with(observed, places, (minute, place) -> CASE
            WHEN (minute.in_night AND minute.zc <= {rule.max_zc}) IS TRUE
                AND (minute.hr <= {rule.max_hr}) IS NOT FALSE
                AND substr(wear, place + 1, 1) = '1'
            THEN place
        END))"""
    base_states = f"translate(wear, '01', '{NONWEAR[0]}{WAKE[0]}')"
    code = f"if(letter = '{WAKE[0]}' AND asleep = '1', '{SLEEP[0]}', letter)"
    codes = f"zip_with(split({base_states}, ''), split(sleep, ''), (letter, asleep) -> {code})"
    smoothed = rolling_majority("sleep_raw", rule.smooth_half_width, rule.smooth_share)
    return (
        derive(nights, sleep_raw=candidate_positions)
        .withColumn(
            "sleep_raw", flags_from_positions("sleep_raw", "0", "length(wear) - 1")
        )
        .withColumn("sleep_smooth", smoothed)
        .withColumn("sleep_bridge", fill_gaps("sleep_smooth", rule.max_gap))
        .withColumn("sleep", keep_long_runs("sleep_bridge", rule.min_run))
        .transform(
            derive,
            states=f"if(sleep LIKE '%1%', array_join({codes}, ''), {base_states})",
        )
    )


def assign_state(minutes: DataFrame) -> DataFrame:
    """Add each minute's ``state``. The order of precedence is non-wear, sleep, wake."""
    worn_state = f"if(sleep, '{SLEEP}', '{WAKE}')"
    return derive(
        minutes,
        state=f"CASE wear WHEN true THEN {worn_state} WHEN false THEN '{NONWEAR}' END",
    )


def score_observed_nights(
    minutes: DataFrame, rule: SleepRule = SLEEP_RULE, grid: GridRule = GRID_RULE
) -> DataFrame:
    """Score the nights of a minute table that have readings. Empty nights have no sleep or wake."""
    return score_nights(pack_nights(minutes, grid, skip_empty=True), rule)


def score_and_number_nights(
    minutes: DataFrame,
    rule: SleepRule = SLEEP_RULE,
    grid: GridRule = GRID_RULE,
    skip_empty: bool = False,
) -> DataFrame:
    """Score a minute table's nights and add the run offsets used to number periods across nights.

    Callers that need only observed minutes can set ``skip_empty`` without affecting period ids.
    """
    scored = score_nights(pack_nights(minutes, grid, skip_empty), rule)
    nights = materialize(scored, "nights", compact=True)
    next_start = f"lead(minute) OVER (PARTITION BY {PARTICIPANT} ORDER BY minute)"
    codes_with_gap = (
        f"letters || if({next_start} > minute + length(letters), '{NONWEAR[0]}', '')"
    )
    boundary_states = alias_columns(
        opens="left(outline, 1)", closes="right(outline, 1)"
    )
    n_runs = size(split_runs("outline")).alias("n_runs")
    spans = derive(explode_night_spans(nights, "states"), outline=codes_with_gap)
    spans = spans.select("*", *boundary_states, n_runs)
    length = F.length("letters").alias("length")
    span_struct = struct("minute", "place", length, "runs_before", "continues")
    span_offsets = (
        compute_run_offsets(spans, PARTICIPANT, "minute")
        .groupBy(*NIGHT_KEY)
        .agg(sort_array(collect_list(span_struct)).alias("stretches"))
    )
    # Without their state codes, the spans are usually small enough for a broadcast join.
    numbered = nights.join(
        materialize(span_offsets, "stretches"), list(NIGHT_KEY), "left"
    )
    codes = "substr(states, it.place + 1, it.length) AS letters"
    fields = (
        f"it.{name} AS {name}"
        for name in ("minute", "place", "runs_before", "continues")
    )
    spans_with_codes = f"transform(stretches, it -> ({', '.join(fields)}, {codes}))"
    return derive(numbered, stretches=spans_with_codes)


def minute_states(nights: DataFrame, observed_only: bool = False) -> DataFrame:
    """Explode scored nights into minutes, each with its signals, flags, sleep run and ``state``.

    Input from `score_and_number_nights` also gets a ``period_id``, which starts at 1 for each
    participant and increments at every ``state_change``, in chronological order.
    """
    run_columns = {
        "sleep_run": run_ids("sleep_bridge"),
        "sleep_run_length": run_lengths("sleep_bridge"),
    }
    if "stretches" in nights.columns:
        run_columns["state_change"] = run_starts("stretches")
        run_columns["period_id"] = continued_run_ids("stretches")
    minutes = assign_state(
        unpack_nights(nights, SLEEP_FLAGS, run_columns, observed_only)
    )
    return minutes.drop("states", "stretches", "in_night")


def filter_sleep_wake(table: DataFrame) -> DataFrame:
    """Keep the rows whose state is sleep or wake, without renumbering periods."""
    return table.where(col("state").isin(SLEEP, WAKE))


def state_runs(nights: DataFrame) -> DataFrame:
    """Run-length encode scored nights: one row per ``state`` run, from ``start`` up to ``end``.

    Bounds come from the night's state string. Heart rate and movement moments and ``steps`` come
    from its observed minutes, so empty minutes are never exploded into rows.
    """
    run_indices = "flatten(transform(runs, (run, i) -> array_repeat(i, int(run.end - run.start))))"
    # The observed minutes are followed by one placeholder slot per run, with null signals.
    run_index = "coalesce(get(numbers, get(places, slot)), slot - size(places))"
    state_cases = " ".join(f"WHEN '{state[0]}' THEN '{state}'" for state in STATES)
    signals = (
        f"get(observed, slot).{name} AS {name}" for name in ("hr", "zc", "steps")
    )
    return (
        add_contiguous_spans(nights, "states")
        .withColumn("runs", runs_with_bounds("stretches"))
        .transform(derive, numbers=run_indices)
        .selectExpr("*", "explode(sequence(0, size(places) + size(runs) - 1)) AS slot")
        .selectExpr(*NIGHT_KEY, f"runs[{run_index}] AS run", *signals)
        .groupBy(*NIGHT_KEY, "run.letter", "run.start", "run.end")
        .agg(moments("hr"), moments("zc"), F.sum("steps"))
        .toDF(*NIGHT_KEY, "state", "start", "end", *_RUN_STATISTICS)
        .transform(derive, state=f"CASE state {state_cases} END")
    )


def period_summary(outline: DataFrame) -> DataFrame:
    """Aggregate `state_runs` to one row per period, including non-wear. The end is exclusive.

    Nights missing from the runs count as non-wear, so a gap of any length adds only one row. Period
    ids are a running count over a participant's runs, of which there are a few dozen per night.
    """
    window = Window.partitionBy(PARTICIPANT).orderBy("start")
    gap_row = {
        "monitoring_date": "monitoring_date + 1",
        "state": f"'{NONWEAR}'",
        "start": "end",
        "end": "resumed",
        **dict.fromkeys(_RUN_STATISTICS, "NULL"),
    }
    numbered = (
        outline.withColumn("resumed", lead("start").over(window))
        .selectExpr(
            "*",
            "explode(if(resumed > end, array(false, true), array(false))) AS is_pause",
        )
        .transform(
            derive,
            **{name: f"if(is_pause, {gap_row[name]}, {name})" for name in gap_row},
        )
        .withColumn("is_change", is_run_start("state", window))
        .withColumn("period_id", running_count(col("is_change"), window))
    )
    return _aggregate_runs(
        numbered,
        [PARTICIPANT, "period_id", "state"],
        minute_start("min(start)").alias("period_start"),
        minute_start("max(end)").alias("period_end"),
        *alias_columns(
            duration_min="double(sum(end - start))",
            monitoring_date="min_by(monitoring_date, start)",
            n_minutes="sum(end - start)",
        ),
    )


def state_totals(outline: DataFrame) -> DataFrame:
    """Aggregate `state_runs` to nightly sleep and wake totals, weighting all minutes equally."""
    totals = alias_columns(total_minutes="sum(end - start)")
    return _aggregate_runs(filter_sleep_wake(outline), [*NIGHT_KEY, "state"], *totals)


def daily_state_summary(nights: DataFrame) -> DataFrame:
    """Compute `state_totals` from scored nights."""
    return state_totals(state_runs(nights))


def _aggregate_runs(
    outline: DataFrame, key: list[str], *aggregates: Column
) -> DataFrame:
    """Group runs by ``key`` and compute ``aggregates``, wear minutes and signal statistics."""
    wear_minutes = alias_columns(
        wear_minutes=f"sum(if(state = '{NONWEAR}', 0, end - start))"
    )
    steps = sum_or_zero("steps").alias("steps_sum")
    pooled = pool_moments(outline, key, ["hr", "zc"], *aggregates, *wear_minutes, steps)
    return pooled.select(*pooled.drop("steps_sum").columns, "steps_sum")


def label_observations(observations: DataFrame, nights: DataFrame) -> DataFrame:
    """Add ``minute_ts`` and that minute's `LABEL_COLUMNS`, all null for rows without a timestamp.

    Each night from `score_and_number_nights`, on either clock, is replicated to the UTC dates it
    overlaps. That day's observations look up their labels in it, avoiding a join with a full minute
    table. Both inputs are packed for the shuffle, which requires reading the observations twice.
    """
    wear_positions = "array_compact(zip_with(observed.wear_raw, places, (seen, at) -> if(seen, at, NULL)))"
    label_arrays = {
        **{
            name: expr(f"cast(split({name}, '') AS array<boolean>)")
            for name in _LABEL_FLAGS
        },
        "sleep_run_length": run_lengths("sleep_bridge"),
        "period_id": continued_run_ids("stretches"),
    }
    first = "stretch.minute"
    last = "(stretch.minute + length(stretch.letters) - 1)"
    days = sequence(bucket(first, DAY_MINUTES), bucket(last, DAY_MINUTES))
    bounds = alias_columns(first=first, last=last, place="stretch.place")
    spans_by_date = (
        derive(nights, pulses=wear_positions)
        .withColumn("wear_raw", flags_from_positions("pulses", "0", "length(wear) - 1"))
        .withColumns(label_arrays)
        .withColumn("stretch", explode("stretches"))
        .withColumn("day", explode(days))
        .select(
            PARTICIPANT,
            expr(f"greatest({first}, day * {DAY_MINUTES}) * {MINUTE_MS}").alias(TIME),
            lit(False).alias("_is_reading"),
            struct("monitoring_date", *bounds, *label_arrays).alias("_night"),
        )
    )
    rows = union_by_name(
        [observations.withColumn("_is_reading", lit(True)), spans_by_date]
    )
    label_exprs = (f"_night.{name}[0] AS {name}" for name in _MINUTE_LABELS)
    label_schema = spans_by_date.selectExpr(
        "_night.monitoring_date", *label_exprs
    ).schema.toNullable()
    labelled = shuffle_and_dedupe_by_day(
        rows,
        [PARTICIPANT, TIME, "_is_reading"],
        finish=_label_sorted_readings,
        added=label_schema,
    )
    minute_ts = window_start(TIME, MINUTE_MS).alias("minute_ts")
    return assign_state(labelled).select(
        *observations.columns, minute_ts, *LABEL_COLUMNS
    )


def _label_sorted_readings(rows: pa.Table) -> pa.Table:
    """Return the readings in time-sorted ``rows``, each labelled from the preceding night span."""
    is_reading = rows["_is_reading"].to_numpy()
    group_ids = np.cumsum(flag_group_starts(rows, [PARTICIPANT]))
    readings = rows.filter(is_reading)
    spans = rows["_night"].filter(~is_reading).combine_chunks()
    span_index = np.cumsum(~is_reading)[is_reading] - 1

    def lookup_by_span(values: np.ndarray | pa.Array) -> np.ndarray:
        """Return each reading's span value, or 0 (never a valid group id) before the first span."""
        return np.append(values, 0)[span_index]

    minute = readings[TIME].fill_null(0).to_numpy() // MINUTE_MS
    is_unmatched = (
        readings[TIME].is_null().to_numpy()
        | (lookup_by_span(group_ids[~is_reading]) != group_ids[is_reading])
        | (minute > lookup_by_span(spans.field("last")))
    )
    position = (
        minute
        - lookup_by_span(spans.field("first"))
        + lookup_by_span(spans.field("place"))
    )
    dates = spans.field("monitoring_date").take(pa.array(span_index, mask=is_unmatched))
    readings = readings.append_column("monitoring_date", dates)
    for name in _MINUTE_LABELS:
        labels = spans.field(name)
        indices = pa.array(
            lookup_by_span(labels.offsets) + position.astype(np.int64),
            mask=is_unmatched,
        )
        readings = readings.append_column(name, labels.values.take(indices))
    return readings


def reading_statistics() -> Column:
    """Build the per-minute aggregate of readings that `period_summary_long` requires."""
    return struct(
        count("*").alias("n_rows"),
        F.min(TIME).alias("first_ms"),
        F.max(TIME).alias("last_ms"),
        moments("bbi").alias("bbi_moments"),
        moments("beats_per_minute").alias("hr_moments"),
        moments("stress_level").alias("stress_moments"),
        count("zero_crossing_count").alias("n_zc"),
    ).alias("readings")


def period_summary_long(states: DataFrame) -> DataFrame:
    """Summarise the raw readings in each sleep or wake period, split by monitoring date.

    Measures are pooled across data types without plausibility limits, so both beat sensors and the
    stress codes are included. The input minutes must contain `reading_statistics`, which avoids
    joining every reading to its labels.
    """
    key = [*NIGHT_KEY, "period_id", "state"]
    measures = ["bbi", "hr", "stress"]
    minutes = filter_sleep_wake(states).where(col("readings").isNotNull())
    periods = pool_moments(
        minutes.select(*key, "zc", "steps", "readings.*"),
        key,
        measures,
        timestamp_millis(F.min("first_ms")).alias("period_start"),
        timestamp_millis(F.max("last_ms")).alias("period_end"),
        F.sum("n_rows").alias("n_rows"),
        sum_or_zero("steps").alias("steps_sum"),
        try_divide(F.sum(col("zc") * col("n_zc")), F.sum("n_zc")).alias(
            "zerocrossing_mean"
        ),
    )
    statistics = [
        f"{name}_{statistic}" for name in measures for statistic in ("mean", "sd")
    ]
    return periods.select(
        *key,
        "period_start",
        "period_end",
        "n_rows",
        *statistics,
        "steps_sum",
        "zerocrossing_mean",
    )
