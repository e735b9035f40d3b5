"""Models for sleep, stress and next-day adherence, always scored on held-out participants."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    greatest,
    lag,
    least,
    lit,
    log1p,
    pmod,
    sin,
    stddev_pop,
    weekday,
)

from pulsegrid.functions.frames import preceding_frame, forward_fill
from pulsegrid.functions.numeric import as_flag, sum_or_zero
from pulsegrid.functions.time import DAY_MS, HOUR_MS, window_start, to_local_ms
from pulsegrid.models.crossfit import classification_quality, cross_fit
from pulsegrid.operators.clean import drop_missing, filter_plausible, filter_valid_time
from pulsegrid.operators.cohort import wear_calendar
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.diary import diary_labels
from pulsegrid.operators.minutes import MINUTE_START_MS
from pulsegrid.operators.reports import is_valid_day
from pulsegrid.operators.sleep import SLEEP, minute_states, score_observed_nights
from pulsegrid.schema import DAY_KEY, NIGHT_KEY, PARTICIPANT, TIME, WEAR_PERCENT
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.session import materialize


def _log_count(count: Column | str) -> Column:
    """Return ``log1p(count)``, or 0 if the count is null or negative."""
    return log1p(greatest(count, lit(0)))


def _null_to_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def learn_sleep_from_diary(
    minutes: DataFrame, diary: DataFrame, margin_minutes: int = 240
) -> DataFrame:
    """Predict ``p_sleep`` for worn minutes with movement data in and around diary nights.

    ``minutes`` is a minute table in local time. The ``margin_minutes`` before and after each night
    provide the awake examples. Features are computed before joining the diary, so they cannot leak
    its times. ``rule_asleep`` is the prediction of the rule-based baseline.
    """
    night_window = Window.partitionBy(*NIGHT_KEY).orderBy("minute")
    narrow_frame = night_window.rangeBetween(-5, 5)
    wide_frame = night_window.rangeBetween(-20, 20)
    local_ms = to_local_ms(MINUTE_START_MS, "zone")
    # The baseline rule scores UTC nights; the time zone is only used for features.
    nights = score_observed_nights(minutes.withColumnRenamed("zone", "seen_zone"))
    minute_features = (
        drop_missing(minute_states(nights, observed_only=True).where("wear"), "zc")
        .withColumns({"movement": _log_count("zc"), "walking": _log_count("steps")})
        .withColumns(
            {
                "movement_near": avg("movement").over(narrow_frame),
                "movement_wide": avg("movement").over(wide_frame),
                "walking_wide": avg("walking").over(wide_frame),
                "hr_wide": avg("hr").over(wide_frame),
                "zone": forward_fill("seen_zone", night_window),
            }
        )
        .withColumn("day_angle", pmod(local_ms, lit(DAY_MS)) * (math.tau / DAY_MS))
    )
    baseline_hr = minutes.groupBy(PARTICIPANT).agg(avg("hr").alias("usual_hr"))
    derived_features = {
        "hr_above_usual": _null_to_zero(col("hr_wide") - col("usual_hr")),
        "day_cos": cos("day_angle"),
        "day_sin": sin("day_angle"),
    }
    features = [
        "movement",
        "movement_near",
        "movement_wide",
        "walking_wide",
        *derived_features,
    ]
    passthrough_cols = [PARTICIPANT, "minute_ts", "diary_asleep"]
    examples = (
        minute_features.join(
            diary_labels(diary, minutes, margin_minutes), [PARTICIPANT, "minute"]
        )
        .join(baseline_hr, PARTICIPANT)
        .withColumns(derived_features)
        .select(
            *passthrough_cols, *features, (col("state") == SLEEP).alias("rule_asleep")
        )
    )
    scored = cross_fit(examples, features, "diary_asleep", "p_sleep", untrained=0.5)
    return scored.select(*passthrough_cols, "fold", "p_sleep", "rule_asleep")


def sleep_model_quality(scored: DataFrame) -> DataFrame:
    """Evaluate the trained model and the rule-based baseline against the diary labels."""
    methods = {"learnt model": "p_sleep", "fixed rule": "rule_asleep"}
    return union_by_name(
        classification_quality(scored, "diary_asleep", col(column)).select(
            lit(method).alias("method"), "*"
        )
        for method, column in methods.items()
    )


def predict_stress_from_heart_rate(
    observations: DataFrame, sensors: Sensors = SENSORS
) -> DataFrame:
    """Predict ``stress_estimate`` from heart rate and steps for each UTC hour with a heart rate.

    Features also include heart rate relative to the participant's mean.
    """
    heart_rate = sensors.heart_rate
    stress = sensors.stress
    steps = sensors.steps
    hourly_stats = (
        filter_plausible(filter_valid_time(observations), heart_rate, stress, steps)
        .groupBy(PARTICIPANT, window_start(TIME, HOUR_MS).alias("hour_start"))
        .agg(
            avg(heart_rate.value()).alias("hr_mean"),
            F.min(heart_rate.value()).alias("hr_min"),
            stddev_pop(heart_rate.value()).alias("hr_sd"),
            avg(stress.value()).alias("stress_mean"),
            _log_count(sum_or_zero(steps.value())).alias("walking"),
        )
    )
    hourly_stats = materialize(drop_missing(hourly_stats, "hr_mean"), "hours")
    baseline_hr = hourly_stats.groupBy(PARTICIPANT).agg(
        avg("hr_mean").alias("usual_hr")
    )
    hr_deviation = col("hr_mean") - col("usual_hr")
    hinge_features = {
        f"hr_over_{knot}": greatest(hr_deviation - knot, lit(0.0))
        for knot in (0, 10, 20)
    }
    features = ["hr_mean", "hr_min", "hr_sd", "walking", "usual_hr", *hinge_features]
    examples = hourly_stats.join(baseline_hr, PARTICIPANT).withColumns(hinge_features)
    scored = cross_fit(
        examples, features, "stress_mean", "raw", (stress.low + stress.high) / 2
    )
    clipped_estimate = least(greatest("raw", lit(stress.low)), lit(stress.high))
    return scored.withColumn("stress_estimate", clipped_estimate).select(
        PARTICIPANT, "hour_start", "hr_mean", "stress_mean", "fold", "stress_estimate"
    )


def forecast_valid_day(adherence: DataFrame) -> DataFrame:
    """Predict ``p_valid`` for each date after a participant's first, using only earlier wear."""
    participant_window = Window.partitionBy(PARTICIPANT).orderBy("study_day")
    valid_flag = as_flag(col("valid_day"))
    features = {
        "previous_pct": lag(WEAR_PERCENT).over(participant_window),
        "previous_valid": lag(valid_flag).over(participant_window),
        "three_day_pct": avg(WEAR_PERCENT).over(participant_window.rowsBetween(-3, -1)),
        "week_valid": avg(valid_flag).over(participant_window.rowsBetween(-7, -1)),
        "overall_pct": avg(WEAR_PERCENT).over(preceding_frame(participant_window)),
        "overall_valid": avg(valid_flag).over(preceding_frame(participant_window)),
        "time_enrolled": log1p("study_day"),
        "weekend": as_flag(weekday("date") >= 5),
    }
    examples = (
        wear_calendar(adherence)
        .withColumn("valid_day", is_valid_day())
        .withColumns(features)
        .where(col("study_day") > 0)
    )
    scored = cross_fit(examples, list(features), "valid_day", "p_valid", untrained=0.5)
    return scored.select(*DAY_KEY, "valid_day", "previous_pct", "fold", "p_valid")
