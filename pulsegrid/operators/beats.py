"""Wear time and heart-rate variability from beat-to-beat intervals (``bbi``, in milliseconds)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    stddev,
    struct,
    unix_date,
    when,
)

from pulsegrid.functions.frames import forward_fill, next_non_null, previous_non_null
from pulsegrid.functions.sql import derive, literal, alias_columns
from pulsegrid.functions.time import (
    DAY_MINUTES,
    DAY_MS,
    MINUTE_MS,
    epoch_day_to_date,
    window_start,
)
from pulsegrid.operators.clean import (
    Clock,
    add_analysis_date,
    add_utc_date,
    filter_plausible,
    is_local,
    filter_by_sensors,
    filter_valid_time,
)
from pulsegrid.operators.dedupe import participant_day_window
from pulsegrid.operators.moments import moments, pool_moments
from pulsegrid.operators.sequences import assign_blocks
from pulsegrid.schema import (
    DAY_KEY,
    PARTICIPANT,
    SERIES_KEY,
    TIME,
    WEAR_MINUTES,
    WEAR_PERCENT,
)
from pulsegrid.sensors import BEATS, SENSORS, Sensor, Sensors

WEAR_CAP_MINUTES = 5
LARGE_DIFF_MS = 50


def wear_credit(gap_ms: str, cap_minutes: float = WEAR_CAP_MINUTES) -> Column:
    """Return the capped gap after a beat as wear milliseconds, or 0 if it is null or negative."""
    return expr(
        f"if({gap_ms} >= 0, least({gap_ms}, {round(cap_minutes * MINUTE_MS)}), 0)"
    )


def wear_percent(minutes_expr: str) -> Column:
    """Convert wear minutes to a percentage of 24 hours, capped at 100."""
    return expr(
        f"if({minutes_expr} > {DAY_MINUTES}, 100, ({minutes_expr}) / {DAY_MINUTES} * 100)"
    )


def successive_diff(col_name: str, window: WindowSpec) -> Column:
    """Return the difference between a column's value and its previous non-null value."""
    return col(col_name) - previous_non_null(col_name, window)


def hrv_aggregates(large_diff_ms: float = LARGE_DIFF_MS) -> list[Column]:
    """Build HRV aggregate expressions over ``bbi`` and its successive differences, ``diff``."""
    n_bbi, n_diff, sdrr, rmssd, _, prr50 = _hrv_statistics(large_diff_ms).values()
    return alias_columns(
        n_bbi=n_bbi,
        bbi_mean="avg(bbi)",
        sdrr=sdrr,
        n_diff=n_diff,
        rmssd=rmssd,
        prr50=prr50,
    )


def _hrv_statistics(large_diff_ms: float) -> dict[str, str]:
    n_large_diffs = f"count_if(abs(diff) > {literal(large_diff_ms)})"
    return {
        "n_bbi": "count(bbi)",
        "n_bbi_diff": "count(diff)",
        "hrv_sdrr_24hr": "stddev(bbi)",
        "hrv_rmssd_24hr": "sqrt(avg(diff * diff))",
        "hrv_rr50_24hr": n_large_diffs,
        "hrv_prr50_24hr": f"try_divide({n_large_diffs}, count(diff))",
    }


def add_gap_to_next(observations: DataFrame) -> DataFrame:
    """Add ``gap_ms``: the time to the participant's next row of the same data type, across days."""
    dated_rows = add_utc_date(observations)
    join_keys = ["date_utc", *SERIES_KEY]
    next_day_first_ms = lead(F.min(TIME)).over(
        Window.partitionBy(*SERIES_KEY).orderBy("date_utc")
    )
    next_days = dated_rows.groupBy(*join_keys).agg(
        next_day_first_ms.alias("_next_day_ms")
    )
    with_next_time = dated_rows.withColumn(
        "_next_ms", lead(TIME).over(participant_day_window())
    )
    return (
        with_next_time.join(next_days, join_keys, "left")
        .transform(derive, gap_ms=f"coalesce(_next_ms, _next_day_ms) - {TIME}")
        .select(*observations.columns, "gap_ms")
    )


def beat_wear_credits(
    observations: DataFrame,
    sensor: Sensor = BEATS,
    cap_minutes: float = WEAR_CAP_MINUTES,
) -> DataFrame:
    """Return each beat's gap to the next row and its wear contribution to `daily_adherence`."""
    wear_ms = wear_credit("nvl2(bbi, gap_ms, NULL)", cap_minutes)
    return add_gap_to_next(filter_by_sensors(observations, sensor)).select(
        PARTICIPANT,
        TIME,
        *alias_columns(worn="bbi IS NOT NULL", gap_min=f"gap_ms / {MINUTE_MS}"),
        (wear_ms / MINUTE_MS).alias("wear_min"),
    )


def daily_adherence(
    observations: DataFrame,
    clock: Clock = "utc",
    sensor: Sensor = BEATS,
    cap_minutes: float = WEAR_CAP_MINUTES,
) -> DataFrame:
    """Compute wear time for each participant-day with at least one beat row.

    Each row with a non-null interval, plausible or not, contributes the capped gap to the
    participant's next row. A gap is attributed entirely to the day on which it starts.
    """
    beats = add_analysis_date(
        add_utc_date(filter_by_sensors(observations, sensor)), clock
    )
    partials = _sum_wear(derive(beats, worn="bbi IS NOT NULL"), "date_utc", cap_minutes)
    return _add_wear_metrics(
        partials.groupBy(*DAY_KEY).agg(*alias_columns(wear_ms="sum(wear_ms)"))
    )


def _sum_wear(
    beats: DataFrame, utc_date_col: str, cap_minutes: float, *extra_aggs: Column
) -> DataFrame:
    """Compute ``wear_ms`` and ``extra_aggs`` per participant, ``date`` and UTC date.

    Beats are sorted within each UTC day. The gap after a day's last row is added after
    aggregation, using the earliest timestamp of the following days.
    """
    worn_at = f"if(worn, {TIME}, NULL)"
    partials = (
        beats.withColumn(
            "next_ms", lead(TIME).over(participant_day_window(utc_date_col))
        )
        .groupBy(*dict.fromkeys([*DAY_KEY, utc_date_col]))
        .agg(
            *alias_columns(
                first_ms=f"min({TIME})",
                open_ms=f"max(if(next_ms IS NULL, {worn_at}, NULL))",
            ),
            F.sum(wear_credit(f"next_ms - {worn_at}", cap_minutes)).alias("wear_ms"),
            *extra_aggs,
        )
    )
    later_days_window = (
        Window.partitionBy(PARTICIPANT)
        .orderBy(unix_date(utc_date_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn("next_ms", F.min("first_ms").over(later_days_window))
        .withColumn(
            "wear_ms", col("wear_ms") + wear_credit("next_ms - open_ms", cap_minutes)
        )
        .drop("first_ms", "open_ms", "next_ms")
    )


def _add_wear_metrics(daily: DataFrame) -> DataFrame:
    """Replace ``wear_ms`` with wear minutes and percentage, placed right after the key columns."""
    minutes_expr = f"wear_ms / {MINUTE_MS}"
    wear_cols = [
        expr(minutes_expr).alias(WEAR_MINUTES),
        wear_percent(minutes_expr).alias(WEAR_PERCENT),
    ]
    return daily.select(*DAY_KEY, *wear_cols, *daily.drop(*DAY_KEY, "wear_ms").columns)


def _add_daily_diff(beats: DataFrame) -> DataFrame:
    return beats.withColumn(
        "diff", successive_diff("bbi", participant_day_window("date"))
    )


def daily_hrv(
    observations: DataFrame,
    clock: Clock = "utc",
    sensor: Sensor = BEATS,
    large_diff_ms: float = LARGE_DIFF_MS,
) -> DataFrame:
    """Compute heart-rate variability for each participant-day with a plausible beat.

    Successive differences span filtered-out beats and gaps of any length within the day;
    `hrv_five_minute` avoids this. ``hrv_prr50_24hr`` is a fraction, not a percentage.
    """
    beats = _add_daily_diff(
        add_analysis_date(filter_plausible(observations, sensor), clock)
    )
    return beats.groupBy(*DAY_KEY).agg(*alias_columns(**_hrv_statistics(large_diff_ms)))


def daily_beats(
    observations: DataFrame, sensor: Sensor = BEATS, clock: Clock = "utc"
) -> DataFrame:
    """Compute the `daily_adherence` and `daily_hrv` metrics in a single pass over the beats."""
    dated_rows = add_analysis_date(
        add_utc_date(filter_by_sensors(observations, sensor)), clock
    )
    plausible_bbi = when(sensor.plausible(), col("bbi"))
    beats = _add_daily_diff(
        dated_rows.withColumns({"worn": isnotnull("bbi"), "bbi": plausible_bbi})
    )
    hrv_exprs = _hrv_statistics(LARGE_DIFF_MS)
    if is_local(clock):
        aggs = [*alias_columns(**hrv_exprs), moments("bbi").alias("bbi_moments")]
        daily = _merge_partial_beat_days(
            _sum_wear(beats, "date_utc", WEAR_CAP_MINUTES, *aggs)
        )
    else:
        daily = _sum_wear(beats, "date", WEAR_CAP_MINUTES, *alias_columns(**hrv_exprs))
    hrv_cols = alias_columns(
        **{name: f"if(n_bbi > 0, {name}, NULL)" for name in hrv_exprs}
    )
    return _add_wear_metrics(daily.select(*DAY_KEY, "wear_ms", *hrv_cols))


def _merge_partial_beat_days(partials: DataFrame) -> DataFrame:
    """Merge per-UTC-date partial aggregates into wear and HRV metrics for each local day."""
    sum_of_squares = "sum(n_bbi_diff * pow(hrv_rmssd_24hr, 2))"
    aggs = alias_columns(
        **{
            name: f"sum({name})"
            for name in ("wear_ms", "n_bbi", "n_bbi_diff", "hrv_rr50_24hr")
        },
        hrv_rmssd_24hr=f"sqrt(try_divide({sum_of_squares}, sum(n_bbi_diff)))",
        hrv_prr50_24hr="try_divide(sum(hrv_rr50_24hr), sum(n_bbi_diff))",
    )
    daily = pool_moments(partials, DAY_KEY, ["bbi"], *aggs)
    return daily.withColumnRenamed("bbi_sd", "hrv_sdrr_24hr")


def hrv_five_minute(
    observations: DataFrame,
    sensor: Sensor = BEATS,
    window_minutes: int = 5,
    max_pause_ms: int = 2000,
) -> DataFrame:
    """Compute short-term HRV in tumbling windows with at least two beats.

    Successive differences never span a window boundary or a gap longer than ``max_pause_ms``.
    """
    if DAY_MINUTES % window_minutes:
        raise ValueError("Windows must divide the day evenly")
    width_ms = window_minutes * MINUTE_MS
    day_window = participant_day_window()
    gap_ms = col(TIME) - lag(TIME).over(day_window)
    is_contiguous = gap_ms <= least(pmod(TIME, lit(width_ms)), lit(max_pause_ms))
    return (
        add_utc_date(filter_plausible(filter_valid_time(observations), sensor))
        .withColumn(
            "diff", when(is_contiguous, col("bbi") - lag("bbi").over(day_window))
        )
        .groupBy(
            "date_utc", PARTICIPANT, window_start(TIME, width_ms).alias("window_start")
        )
        .agg(*hrv_aggregates())
        .where(col("n_bbi") >= 2)
        .drop("date_utc")
    )


def bbi_source_agreement(
    observations: DataFrame, sensors: Sensors = SENSORS, tolerance_ms: int = 150
) -> DataFrame:
    """Measure agreement between the two beat sensors per participant and UTC date.

    Each enhanced beat is matched to the nearest plain beat within the tolerance, with ties going
    to the earlier one. Both sensors are sorted together, so only the previous and next plain beats
    need to be checked.
    """
    is_plain = sensors.beats.recorded()
    beats = filter_plausible(
        filter_valid_time(observations), sensors.beats, sensors.enhanced_beats
    ).select(PARTICIPANT, TIME, "bbi", is_plain.alias("is_plain"))
    block_window = Window.partitionBy(PARTICIPANT, "block").orderBy(
        TIME, desc("is_plain")
    )
    previous_gap_ms = col(TIME) - col("before")[TIME]
    next_gap_ms = col("after")[TIME] - col(TIME)
    matched_bbi = when(
        previous_gap_ms <= least(next_gap_ms, lit(tolerance_ms)), col("before.bbi")
    ).when(next_gap_ms <= tolerance_ms, col("after.bbi"))
    return (
        assign_blocks(beats, TIME, DAY_MS, tolerance_ms)
        .withColumn("plain", when(col("is_plain"), struct(TIME, "bbi")))
        .withColumns(
            {
                "before": forward_fill("plain", block_window),
                "after": next_non_null("plain", block_window),
            }
        )
        .where(~col("is_plain") & ~col("in_margin"))
        .withColumn("diff", col("bbi") - matched_bbi)
        .groupBy(PARTICIPANT, epoch_day_to_date("block").alias("date"))
        .agg(
            count("*").alias("n_enhanced"),
            count("diff").alias("n_matched"),
            avg("diff").alias("mean_diff"),
            avg(F.abs("diff")).alias("mean_abs_diff"),
            stddev("diff").alias("sd_diff"),
        )
    )
