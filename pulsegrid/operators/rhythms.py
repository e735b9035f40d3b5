"""Circadian rhythm metrics for activity, heart rate and stress."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    atan2,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    covar_pop,
    hypot,
    lag,
    lit,
    pmod,
    sin,
    sort_array,
    stddev,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from pulsegrid.functions.time import DAY_MS, HOUR_MS, bucket, hour_of, to_local_ms
from pulsegrid.operators.clean import (
    add_local_time,
    add_valid_zone,
    drop_missing,
    filter_plausible,
    filter_valid_time,
)
from pulsegrid.operators.ordering import exact_quantiles
from pulsegrid.operators.sequences import assign_blocks
from pulsegrid.schema import PARTICIPANT, TIME
from pulsegrid.sensors import HEART_RATE, SENSORS, Sensor, Sensors
from pulsegrid.session import materialize

_BLOCK_HOURS = 28 * 24


def diurnal_profile(observations: DataFrame, sensors: Sensors = SENSORS) -> DataFrame:
    """Aggregate cohort heart rate and stress by local hour, weighting participants equally."""
    is_heart_rate = sensors.heart_rate.recorded()
    value = coalesce(sensors.heart_rate.value(), sensors.stress.value())
    keys = ["measure", "hour_local"]
    participant_means = materialize(
        add_local_time(
            filter_plausible(
                filter_valid_time(observations), sensors.heart_rate, sensors.stress
            )
        )
        .withColumn("measure", when(is_heart_rate, "hr").otherwise("stress"))
        .groupBy(PARTICIPANT, *keys)
        .agg(count("*").alias("n_readings"), avg(value).alias("mean")),
        "hourly-means",
    )
    cohort = participant_means.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"),
        count("*").alias("n_participants"),
        avg("mean").alias("cohort_mean"),
        stddev("mean").alias("cohort_sd"),
    )
    return cohort.join(
        exact_quantiles(participant_means, keys, "mean", {"cohort_median": 0.5}), keys
    ).select(
        *keys,
        "n_readings",
        "n_participants",
        "cohort_mean",
        "cohort_median",
        "cohort_sd"
    )


def rest_activity_rhythm(hourly: DataFrame) -> DataFrame:
    """Compute non-parametric actigraphy measures from each participant's `hourly_steps`.

    Interdaily stability is the fraction of total variance explained by the mean 24-hour profile.
    Intradaily variability is the mean squared hour-to-hour change divided by the total variance.
    ``m10`` and ``l5`` are the means of the profile's most active ten and least active five
    consecutive hours. Unobserved hours are treated as missing, not as zero.
    """
    steps_df = drop_missing(hourly, "hour_start").select(
        PARTICIPANT,
        bucket("unix_millis(hour_start)", HOUR_MS).alias("hour"),
        col("hourly_steps").alias("steps"),
    )
    hour, steps = col("hour"), col("steps")
    window = Window.partitionBy(PARTICIPANT, "block").orderBy(hour)
    change = when(hour - lag(hour).over(window) == 1, steps - lag(steps).over(window))
    profile = (
        assign_blocks(steps_df, "hour", _BLOCK_HOURS, margin=1)
        .withColumn("change", change)
        .where(~col("in_margin"))
        .groupBy(PARTICIPANT, pmod(hour, lit(24)).alias("hour_of_day"))
        .agg(
            count("*").alias("n"),
            avg(steps).alias("level"),
            var_pop(steps).alias("spread"),
            F.min(steps).alias("least"),
            F.max(steps).alias("most"),
            count("change").alias("n_changes"),
            F.sum(F.pow("change", 2)).alias("squared_changes"),
        )
    )
    participant_window = Window.partitionBy(PARTICIPANT)
    n, level = col("n"), col("level")
    explained_var = F.sum(n * F.pow(level - col("overall"), 2)) / F.sum(n)
    residual_var = F.sum(n * col("spread")) / F.sum(n)
    total_var = when(F.min("least") < F.max("most"), explained_var + residual_var)
    mean_squared_change = try_divide(F.sum("squared_changes"), F.sum("n_changes"))
    levels = sort_array(collect_list(struct("hour_of_day", level)))["level"]
    m10, l5 = col("m10"), col("l5")
    return (
        profile.withColumn(
            "overall",
            F.sum(n * level).over(participant_window)
            / F.sum(n).over(participant_window),
        )
        .groupBy(PARTICIPANT)
        .agg(
            F.sum(n).alias("n_hours"),
            try_divide(explained_var, total_var).alias("interdaily_stability"),
            try_divide(mean_squared_change, total_var).alias("intradaily_variability"),
            when(count("*") == 24, levels).alias("levels"),
        )
        .withColumns(
            {
                "m10": array_max(_circular_means(col("levels"), 10)),
                "l5": array_min(_circular_means(col("levels"), 5)),
            }
        )
        .withColumn("relative_amplitude", try_divide(m10 - l5, m10 + l5))
        .drop("levels")
    )


def _circular_means(values: Column, window_size: int) -> Column:
    """Return the rolling mean starting at each array index, wrapping around the end."""

    def window_mean(_: Column, start: Column) -> Column:
        window_values = F.slice(concat(values, values), start + 1, window_size)
        return aggregate(window_values, lit(0.0), lambda acc, x: acc + x) / window_size

    return transform(values, window_mean)


def heart_rate_cosinor(
    observations: DataFrame, sensor: Sensor = HEART_RATE, min_hours: int = 12
) -> DataFrame:
    """Fit a 24-hour cosinor model to each participant's heart rate by least squares, in local time.

    The model is linear in the cosine and sine of the time of day, so it can be solved from a single
    aggregation of covariances. Participants with readings in fewer than ``min_hours`` distinct
    hours of the day are excluded.
    """
    angle = pmod("wall_ms", lit(DAY_MS)) * (math.tau / DAY_MS)
    n_distinct_hours = bit_count(bit_or(F.pow(2, hour_of("wall_ms")).cast("int")))
    hr = col(sensor.measure)
    grouped = (
        add_valid_zone(filter_plausible(filter_valid_time(observations), sensor))
        .withColumn("wall_ms", to_local_ms(TIME, "valid_zone"))
        .withColumns({"c": cos(angle), "s": sin(angle)})
        .groupBy(PARTICIPANT)
    )
    var_c = var_pop("c")
    var_s = var_pop("s")
    cov_cs = covar_pop("c", "s")
    cov_hr_c = covar_pop(hr, "c")
    cov_hr_s = covar_pop(hr, "s")
    hr_varies = F.min(hr) < F.max(hr)
    det = var_c * var_s - cov_cs * cov_cs
    coef_c = when(
        hr_varies, try_divide(cov_hr_c * var_s - cov_hr_s * cov_cs, det)
    ).otherwise(0.0)
    coef_s = when(
        hr_varies, try_divide(cov_hr_s * var_c - cov_hr_c * cov_cs, det)
    ).otherwise(0.0)
    peak_hour = pmod(atan2(coef_s, coef_c) * (24 / math.tau), lit(24.0))
    r_squared = try_divide(coef_c * cov_hr_c + coef_s * cov_hr_s, var_pop(hr))
    fits = grouped.agg(
        count("*").alias("n_readings"),
        (avg(hr) - coef_c * avg("c") - coef_s * avg("s")).alias("mesor"),
        hypot(coef_c, coef_s).alias("amplitude"),
        when(hr_varies, peak_hour).alias("peak_hour"),
        when(hr_varies, r_squared).alias("r_squared"),
        n_distinct_hours.alias("hours_seen"),
    )
    return fits.where(col("hours_seen") >= min_hours).drop("hours_seen")
