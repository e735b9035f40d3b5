"""Compare self-reported sleep diary entries with the participants' scored minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_micros,
)

from pulsegrid.functions.time import DAY_MINUTES, MINUTE_MS
from pulsegrid.operators.minutes import GRID_RULE, GridRule
from pulsegrid.operators.sleep import STATES
from pulsegrid.operators.sleep_metrics import minutes_by_state, night_periods
from pulsegrid.schema import NIGHT_KEY, PARTICIPANT

_MINUTE_MICROS = MINUTE_MS * 1000
_INTERVAL_KEY = (PARTICIPANT, "asleep_from", "asleep_until")


def filter_valid_entries(diary: DataFrame) -> DataFrame:
    """Keep entries with a positive duration and add the range of minutes that start within each.

    The range is half-open: ``[asleep_from, asleep_until)``.
    """
    return diary.where(col("woke_at") > col("fell_asleep_at")).withColumns(
        {
            "asleep_from": ceil(_to_epoch_micros("fell_asleep_at") / _MINUTE_MICROS),
            "asleep_until": ceil(_to_epoch_micros("woke_at") / _MINUTE_MICROS),
        }
    )


def _to_epoch_micros(name: str) -> Column:
    return unix_micros(col(name).cast("timestamp"))


def _explode_by_night(
    entries: DataFrame, minutes: DataFrame, grid: GridRule, widen: int
) -> DataFrame:
    """Explode each distinct interval, padded by ``widen`` minutes, to one row per monitoring date.

    Intervals are clipped to the participant's recording period, so a mistyped year cannot inflate
    the row count. ``n_recorded`` is the length of the clipped interval in minutes.
    """
    recording_periods = minutes.groupBy(PARTICIPANT).agg(
        F.min("minute").alias("record_from"), F.max("minute").alias("record_to")
    )
    first_minute = f"greatest(asleep_from - {widen}, record_from)"
    last_minute = f"least(asleep_until + {widen} - 1, record_to)"
    dates = sequence(
        *(
            grid.monitoring_date(f"{bound} * {MINUTE_MS}")
            for bound in (first_minute, last_minute)
        )
    )
    return (
        entries.select(*_INTERVAL_KEY)
        .distinct()
        .join(recording_periods, PARTICIPANT)
        .where(f"{first_minute} <= {last_minute}")
        .withColumn("n_recorded", expr(f"{last_minute} - {first_minute} + 1"))
        .select(*_INTERVAL_KEY, "n_recorded", explode(dates).alias("monitoring_date"))
    )


def diary_agreement(
    diary: DataFrame, minutes: DataFrame, nights: DataFrame, grid: GridRule = GRID_RULE
) -> DataFrame:
    """Return each valid entry's minutes by state and the fraction of wear time scored as sleep.

    ``nights`` holds the scored nights derived from ``minutes``. Duplicate and overlapping entries
    are evaluated independently.
    """
    entries = filter_valid_entries(diary)
    overlap = least("end", "asleep_until") - greatest("start", "asleep_from")
    state_counts = (
        _explode_by_night(entries, minutes, grid, widen=0)
        .join(night_periods(nights), list(NIGHT_KEY), "left")
        .groupBy(*_INTERVAL_KEY, "n_recorded")
        .agg(*minutes_by_state(greatest(overlap, lit(0))))
        # All other minutes are non-wear, so nights without readings need no scoring.
        .withColumn(
            "nonwear_minutes", expr("n_recorded - sleep_minutes - wake_minutes")
        )
    )
    count_columns = [f"{state}_minutes" for state in STATES]
    diary_minutes = (
        _to_epoch_micros("woke_at") - _to_epoch_micros("fell_asleep_at")
    ) / _MINUTE_MICROS
    sleep_minutes = col("sleep_minutes")
    return (
        entries.join(state_counts, list(_INTERVAL_KEY), "left")
        .fillna(0, count_columns)
        .select(
            "entry_id",
            PARTICIPANT,
            diary_minutes.alias("diary_minutes"),
            *count_columns,
            try_divide(sleep_minutes, sleep_minutes + col("wake_minutes")).alias(
                "agreement"
            ),
        )
    )


def diary_labels(
    diary: DataFrame, minutes: DataFrame, widen: int, grid: GridRule = GRID_RULE
) -> DataFrame:
    """Label each participant-minute within ``widen`` minutes of an entry with ``diary_asleep``."""
    night_start = grid.first_minute("monitoring_date")
    first_minute = greatest(col("asleep_from") - widen, night_start)
    last_minute = least(col("asleep_until") + widen, night_start + DAY_MINUTES) - 1
    is_asleep = col("minute").between(col("asleep_from"), col("asleep_until") - 1)
    return (
        _explode_by_night(filter_valid_entries(diary), minutes, grid, widen)
        .withColumn("minute", explode(sequence(first_minute, last_minute)))
        .groupBy(PARTICIPANT, "minute")
        .agg(bool_or(is_asleep).alias("diary_asleep"))
    )
