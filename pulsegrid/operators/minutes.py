"""Resample all sensors to a gap-free minute grid for each participant.

``minute`` is the number of UTC minutes since the Unix epoch. Rows are keyed and ordered by it, so
clock changes never merge or duplicate minutes. Local time only assigns a minute to a night.

The grid is processed as packed *nights*: one row per participant and monitoring date, which bounds
the row size and distributes long recordings across the cluster. A night stores its observed minutes
in the ``observed`` array, their offsets within the night in ``places``, and ``wear`` as a flag
string. Empty minutes are only generated when a night is unpacked, so they are not shuffled.

On the local clock, ``observed`` also includes each empty minute at which the time zone may change
or UTC time may jump. Every other minute is contiguous with the preceding entry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline_outer,
    lit,
    sort_array,
)

from pulsegrid.functions.flags import flags_from_positions, is_set, rolling_majority
from pulsegrid.functions.frames import previous_non_null
from pulsegrid.functions.sql import derive, alias_columns
from pulsegrid.functions.time import (
    DAY_MINUTES,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    UTC_FALLBACK,
    bucket,
    date_of,
    epoch_day_to_date,
    hour_of,
    minute_start,
    to_timestamp_ntz,
    to_local_ms,
    zone_offset_ms,
)
from pulsegrid.operators.clean import (
    Clock,
    add_utc_date,
    add_valid_zone,
    is_local,
    filter_valid_time,
)
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.sequences import assign_blocks
from pulsegrid.schema import NIGHT_KEY, PARTICIPANT, TIME
from pulsegrid.session import materialize, shuffle_partitions

# Heart rates at or below this do not indicate wear and are excluded from the per-minute mean.
PULSE_FLOOR = 30

MINUTE_START_MS = f"minute * {MINUTE_MS}"


@dataclass(frozen=True)
class GridRule:
    """Settings for wear smoothing and the night window.

    A minute counts as worn if a pulse was detected in ``wear_share`` of the minutes within
    ``wear_half_width``. A monitoring date starts at ``night_start_hour`` on the previous evening.
    """

    wear_half_width: int = 5
    wear_share: float = 0.5
    night_start_hour: int = 20
    night_end_hour: int = 12

    def __post_init__(self) -> None:
        if not 0 <= self.night_end_hour < self.night_start_hour <= 24:
            raise ValueError(
                "The night must begin by midnight and end before the next one begins"
            )

    @property
    def evening_minutes(self) -> int:
        """The number of minutes from the start of a monitoring date to midnight."""
        return (24 - self.night_start_hour) * 60

    def first_minute(self, monitoring_date: str) -> Column:
        """Return the first epoch minute of a monitoring date."""
        return expr(
            f"unix_date({monitoring_date}) * {DAY_MINUTES}L - {self.evening_minutes}"
        )

    def monitoring_date(self, clock_ms: str) -> Column:
        """Return the monitoring date of a clock time."""
        return date_of(f"{clock_ms} + {self.evening_minutes * MINUTE_MS}")

    @property
    def night_ms(self) -> int:
        """The length of the sleep scoring window, measured from the start of a monitoring date."""
        return self.evening_minutes * MINUTE_MS + self.night_end_hour * HOUR_MS

    def elapsed_ms(self, clock_ms: str) -> Column:
        """Return the offset of a clock time from the start of its monitoring date."""
        return expr(f"pmod({clock_ms} + {self.evening_minutes * MINUTE_MS}, {DAY_MS})")

    def in_night(self, clock_ms: str) -> Column:
        """Return whether a clock time falls within the sleep scoring window."""
        return self.elapsed_ms(clock_ms) < self.night_ms


GRID_RULE = GridRule()


def observed_minutes(
    observations: DataFrame, *others: Column, clock: Clock = "utc"
) -> DataFrame:
    """Aggregate readings of all data types to one row per participant and observed ``minute``.

    ``wear_raw`` indicates whether a pulse was detected. ``zc`` is the mean zero-crossing count,
    ``hr`` the mean heart rate and ``steps`` the step total; each is null if it has no values.
    ``others`` are additional aggregates. On the local clock, ``zone`` is the minute's latest valid
    time zone.
    """
    df = add_utc_date(filter_valid_time(observations)).withColumn(
        "minute", bucket(TIME, MINUTE_MS)
    )
    has_pulse = f"beats_per_minute > {PULSE_FLOOR}"
    signals = {
        "wear_raw": f"count_if(bbi > 0 OR {has_pulse}) > 0",
        "zc": "avg(zero_crossing_count)",
        "hr": f"avg(if({has_pulse}, beats_per_minute, NULL))",
        "steps": "sum(steps)",
    }
    if is_local(clock):
        df = add_valid_zone(df)
        signals["zone"] = (
            f"min_by(valid_zone, nvl2(valid_zone, (-{TIME}, valid_zone), NULL))"
        )
    minutes = df.groupBy("minute", PARTICIPANT, "date_utc").agg(
        *alias_columns(**signals), *others
    )
    return minutes.drop("date_utc")


def build_minute_table(
    observations: DataFrame, *others: Column, clock: Clock = "utc"
) -> DataFrame:
    """Materialize `observed_minutes` so that grid operations do not rescan the readings."""
    minutes = observed_minutes(observations, *others, clock=clock)
    # Sorted minutes compress better, both here and in downstream shuffles.
    minutes = minutes.sortWithinPartitions(PARTICIPANT, "minute")
    return materialize(minutes, "minutes", compact=True)


def pack_nights(
    minutes: DataFrame, rule: GridRule = GRID_RULE, skip_empty: bool = False
) -> DataFrame:
    """Pack `build_minute_table` output into nights covering each participant's whole recording.

    Nights use the same clock as the input. Those far from any reading are entirely non-wear, so
    wear-time aggregations can set ``skip_empty`` to avoid generating years of empty nights for a
    single outlier timestamp.
    """
    if "zone" not in minutes.columns:
        return _pack_utc_nights(minutes, rule, 0 if skip_empty else None)
    # A local night can overlap the previous and next UTC nights.
    return _repack_by_wall_clock(
        _pack_utc_nights(minutes, rule, 1 if skip_empty else None), rule
    )


def _pack_utc_nights(
    minutes: DataFrame, rule: GridRule, padding: int | None
) -> DataFrame:
    """Pack the UTC nights within ``padding`` nights of a reading, or all nights if it is None."""
    value_cols = ", ".join(minutes.drop(PARTICIPANT, "minute").columns)
    shifted_minute = f"minute + {rule.evening_minutes}"
    blocks = assign_blocks(minutes, shifted_minute, DAY_MINUTES, rule.wear_half_width)
    blocks = blocks.withColumn("monitoring_date", epoch_day_to_date("block"))
    # Deriving these columns after the shuffle is cheaper than shuffling them.
    derived_cols = {
        "observed": f"if(NOT in_margin, struct(minute, {value_cols}, in_night), NULL)",
        "pulse": "if(wear_raw, minute, NULL)",
    }
    nights = (
        union_by_name([blocks, _build_night_calendar(blocks, rule, padding)])
        .repartition(shuffle_partitions(minutes.sparkSession), *NIGHT_KEY)
        .withColumn("in_night", rule.in_night(MINUTE_START_MS))
        .transform(derive, **derived_cols)
        .groupBy(*NIGHT_KEY)
        .agg(
            *alias_columns(
                observed="sort_array(collect_list(observed))",
                pulses="sort_array(collect_list(pulse))",
                first_minute="max(greatest(record_first, night_first))",
                last_minute="max(least(record_last, night_last))",
                seen_from=f"max(greatest(record_first, night_first - {rule.wear_half_width}))",
                seen_to=f"max(least(record_last, night_last + {rule.wear_half_width}))",
            )
        )
        .where("first_minute <= last_minute")
    )
    # Smooth wear over the pulses in the night and its margins, then trim the margins.
    return (
        nights.withColumn(
            "pulses", flags_from_positions("pulses", "seen_from", "seen_to")
        )
        .withColumn(
            "wear", rolling_majority("pulses", rule.wear_half_width, rule.wear_share)
        )
        .selectExpr(
            *NIGHT_KEY,
            "first_minute",
            "observed",
            "transform(observed.minute, minute -> int(minute - first_minute)) AS places",
            "substr(wear, first_minute - seen_from + 1, last_minute - first_minute + 1) AS wear",
        )
    )


def _build_night_calendar(
    blocks: DataFrame, rule: GridRule, padding: int | None
) -> DataFrame:
    """List each participant's monitoring dates, with the recording and night minute bounds."""
    if padding is None:
        dates = "sequence(min(monitoring_date), max(monitoring_date))"
    else:
        pad_date = f"day -> sequence(day - {padding}, day + {padding})"
        dates = f"array_distinct(flatten(transform(collect_set(monitoring_date), {pad_date})))"
    return (
        blocks.groupBy(PARTICIPANT)
        .agg(
            *alias_columns(
                record_first="min(minute)",
                record_last="max(minute)",
                monitoring_date=dates,
            )
        )
        .withColumn("monitoring_date", explode("monitoring_date"))
        .withColumn("night_first", rule.first_minute("monitoring_date"))
        .transform(derive, night_last=f"night_first + {DAY_MINUTES - 1}")
    )


def add_contiguous_spans(nights: DataFrame, string_col: str) -> DataFrame:
    """Add ``stretches``, the contiguous time spans of each night. Only travel produces several.

    Each span has its first ``minute``, that minute's offset in the night as ``place``, and its
    substring of ``string_col`` as ``letters``.
    """
    base_minute = "get(observed, {0}).minute - get(places, {0})".format
    has_gap = (
        f"{base_minute('slot')} != coalesce({base_minute('slot - 1')}, first_minute)"
    )
    start = "(place AS place, observed[slot].minute AS minute)"
    starts = f"array_compact(transform(places, (place, slot) -> if({has_gap}, {start}, NULL)))"
    end = f"coalesce(get(stretches, number + 1).place, length({string_col}))"
    substring = f"substr({string_col}, start.place + 1, {end} - start.place)"
    span = f"(start.place AS place, start.minute AS minute, {substring} AS letters)"
    with_starts = derive(
        nights, stretches=f"array((0 AS place, first_minute AS minute)) || {starts}"
    )
    return derive(
        with_starts, stretches=f"transform(stretches, (start, number) -> {span})"
    )


def explode_night_spans(nights: DataFrame, string_col: str) -> DataFrame:
    """Return one row per span from `add_contiguous_spans`."""
    # inline_outer stops the optimizer from recomputing the array in an inferred size filter.
    return add_contiguous_spans(nights, string_col).select(
        *NIGHT_KEY, inline_outer("stretches")
    )


def unpack_nights(
    nights: DataFrame,
    flags: Sequence[str] = ("wear",),
    arrays: Mapping[str, Column] | None = None,
    observed_only: bool = False,
) -> DataFrame:
    """Explode nights to one row per minute, or per observed minute, with its signals and flags.

    ``arrays`` defines additional columns as arrays with one element per minute. Other night-level
    columns are repeated on each row.
    """
    arrays = arrays or {}
    packed = nights.withColumns(
        {**arrays, **{name: expr(f"binary({name})") for name in flags}}
    )
    if observed_only:
        exploded = packed.selectExpr("*", "posexplode(places) AS (latest, place)")
    else:
        # For each offset, the index of the latest ``observed`` entry at or before it, or -1.
        leading_slots = "array_repeat(-1, coalesce(get(places, 0), length(wear)))"
        n_minutes = "coalesce(get(places, slot + 1), length(wear)) - place"
        slots = f"flatten(transform(places, (place, slot) -> array_repeat(slot, {n_minutes})))"
        exploded = (
            packed.selectExpr("*", f"{leading_slots} || {slots} AS slots")
            .selectExpr("*", "explode(sequence(0, length(wear) - 1)) AS place")
            .selectExpr("*", "get(slots, place) AS latest")
        )
    exploded = exploded.selectExpr(
        "*", "if(get(places, latest) = place, latest, -1) AS slot"
    )
    signals = {
        name: expr(f"get(observed, {'latest' if name == 'zone' else 'slot'}).{name}")
        for name in nights.schema["observed"].dataType.elementType.names
    }
    minute = "coalesce(get(observed, latest).minute - get(places, latest), first_minute) + place"
    return exploded.withColumns(
        {
            **signals,
            **{name: is_set(name, "place") for name in flags},
            **{name: expr(f"{name}[place]") for name in arrays},
            "minute": expr(minute),
            "minute_ts": minute_start(minute),
            "wear_raw": expr("get(observed, slot).wear_raw IS TRUE"),
        }
    ).drop("first_minute", "observed", "places", "place", "slots", "slot", "latest")


def minute_signals(minutes: DataFrame, rule: GridRule = GRID_RULE) -> DataFrame:
    """Gap-fill `build_minute_table` output, with smoothed ``wear`` and `add_wall_clock` columns."""
    return add_wall_clock(unpack_nights(pack_nights(minutes, rule)), rule)


def add_wall_clock(minutes: DataFrame, rule: GridRule = GRID_RULE) -> DataFrame:
    """Add ``timezone_used``, local time, date, hour and ``in_night`` to unpacked minutes."""
    zone = "zone" if "zone" in minutes.columns else "string(NULL)"
    clock_cols = {
        "timezone_used": coalesce(expr(zone), lit(UTC_FALLBACK)),
        "minute_local": to_timestamp_ntz("wall"),
        "date_local": date_of("wall"),
        "hour_local": hour_of("wall"),
        "in_night": rule.in_night("wall"),
    }
    with_local_time = minutes.withColumn("wall", to_local_ms(MINUTE_START_MS, zone))
    return with_local_time.withColumns(clock_cols).drop("wall", "zone")


def _repack_by_wall_clock(nights: DataFrame, rule: GridRule) -> DataFrame:
    """Repack UTC nights that have time zones into nights on the participant's local clock.

    Nights are split into segments with a single zone, UTC offset and local date, usually two per
    night. If travel leaves a date and returns to it, that date's segments are treated as adjacent.
    """
    utc_offset = zone_offset_ms(f"{{0}} * {MINUTE_MS}", "zone").format
    last_minute = "(first_minute + length(wear) - 1)"
    offset_changed = f"{utc_offset('minute')} != {utc_offset('first_minute')}"
    transition = f"array_min(filter(sequence(first_minute, {last_minute}), minute -> {offset_changed}))"
    same_offset = f"{utc_offset('first_minute')} = {utc_offset(last_minute)}"
    zone_segments = _split_by_timezone(materialize(nights, "nights", compact=True))
    offset_segments = _split_at_minute(
        zone_segments, expr(f"if({same_offset}, {last_minute} + 1, {transition})")
    )

    local_ms = f"first_minute * {MINUTE_MS} + {utc_offset('first_minute')}"

    def first_minute_after(elapsed_ms: int) -> Column:
        return col("first_minute") + ceil(
            (elapsed_ms - rule.elapsed_ms(local_ms)) / MINUTE_MS
        )

    minute = "coalesce(seen.minute, first_minute)"
    fields = {
        name: f"seen.{name}"
        for name in nights.schema["observed"].dataType.elementType.names
    }
    fields |= {"minute": minute, "zone": "zone", "in_night": f"{minute} < night_end"}
    fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    entries = "if(get(observed, 0).minute <=> first_minute, observed, array(NULL) || observed)"
    segments = (
        _split_at_minute(offset_segments, first_minute_after(DAY_MS))
        # Using a generator evaluates night_end once per segment rather than once per minute.
        .select(
            "*", explode(array(first_minute_after(rule.night_ms))).alias("night_end")
        )
        .withColumn("monitoring_date", rule.monitoring_date(local_ms))
        .transform(
            derive, observed=f"transform({entries}, seen -> struct({fields_sql}))"
        )
    )
    shift = "piece.first_minute - length(array_join(slice(pieces.wear, 1, i), ''))"
    to_offsets = "(piece, shift) -> transform(piece.observed.minute, minute -> int(minute - shift))"
    return (
        segments.selectExpr(*NIGHT_KEY, "struct(first_minute, wear, observed) AS piece")
        .repartition(shuffle_partitions(nights.sparkSession), *NIGHT_KEY)
        .groupBy(*NIGHT_KEY)
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .selectExpr(
            *NIGHT_KEY,
            "pieces[0].first_minute AS first_minute",
            "flatten(pieces.observed) AS observed",
            f"flatten(zip_with(pieces, transform(pieces, (piece, i) -> {shift}), {to_offsets})) places",
            "array_join(pieces.wear, '') AS wear",
        )
    )


def _split_by_timezone(nights: DataFrame) -> DataFrame:
    """Split UTC nights into single-``zone`` segments, forward-filling the last observed zone."""
    last_zone = expr("try_element_at(array_compact(observed.zone), -1)")
    window = Window.partitionBy(PARTICIPANT).orderBy("monitoring_date")
    previous_zones = nights.select(*NIGHT_KEY, last_zone.alias("zone")).select(
        *NIGHT_KEY, previous_non_null("zone", window).alias("inherited")
    )
    marker = "nvl2(zone, (slot AS slot, places[slot] AS place, zone AS zone), NULL)"
    markers = f"array_compact(transform(observed.zone, (zone, slot) -> {marker}))"
    zone_changes = (
        "filter(marks, (mark, i) -> i = 0 OR NOT mark.zone <=> get(marks, i - 1).zone)"
    )
    n_entries = "coalesce(get(marks, i + 1).slot, size(observed)) - mark.slot"
    n_minutes = "coalesce(get(marks, i + 1).place, length(wear)) - mark.place"
    segment = f"""(
        mark.zone AS zone,
        first_minute + mark.place AS first_minute,
        slice(observed, mark.slot + 1, {n_entries}) AS observed,
        substr(wear, mark.place + 1, {n_minutes}) AS wear
    )"""
    return (
        nights.join(materialize(previous_zones, "inherited-zones"), list(NIGHT_KEY))
        .transform(
            derive,
            marks=f"array((0 AS slot, 0 AS place, inherited AS zone)) || {markers}",
        )
        .transform(derive, marks=zone_changes)
        .selectExpr(PARTICIPANT, f"inline(transform(marks, (mark, i) -> {segment}))")
    )


def _split_at_minute(segments: DataFrame, minute: Column) -> DataFrame:
    """Split each segment in two, with the second part starting at ``minute``. Drop empty parts."""
    before = """(
        first_minute AS first_minute,
        filter(observed, seen -> seen.minute < cut) AS observed,
        left(wear, int(cut - first_minute)) AS wear
    )"""
    after = """(
        cut AS first_minute,
        filter(observed, seen -> seen.minute >= cut) AS observed,
        substr(wear, int(cut - first_minute) + 1) AS wear
    )"""
    parts = f"filter(array({before}, {after}), part -> part.wear != '')"
    return segments.withColumn("cut", minute).selectExpr(
        PARTICIPANT, "zone", f"inline({parts})"
    )
