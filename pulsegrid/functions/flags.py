"""Expressions over short boolean sequences encoded as bit strings, such as ``"0011101"``.

A night's 1440 minutes fit in one value, so smoothing, gap filling and run-length calculations
become string functions, which are much cheaper than chained windows over 1440 rows. Indices are
0-based. Arguments are evaluated more than once, so pass columns rather than expensive expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pulsegrid.functions.sql import literal


def flags_from_positions(positions: str, first: str, last: str) -> Column:
    """Build a bit string from ``first`` to ``last``, set at the given ascending positions."""
    n_zeros = f"position - coalesce(get({positions}, i - 1) + 1, {first})"
    segments = (
        f"transform({positions}, (position, i) -> repeat('0', int({n_zeros})) || '1')"
    )
    return expr(f"rpad(array_join({segments}, ''), int(({last}) - ({first}) + 1), '0')")


def is_set(flags: str, index: str) -> Column:
    """Test the flag at ``index``. ``flags`` must be cast to binary, so the lookup avoids a scan."""
    return expr(f"substr({flags}, {index} + 1, 1) = binary('1')")


def rolling_majority(flags: str, half_width: int, min_fraction: float) -> Column:
    """Flag positions where at least ``min_fraction`` of a centred window is set.

    The window is truncated at both ends of the string.
    """
    if not 0 < min_fraction <= 1:
        raise ValueError(f"A share must be above 0 and at most 1, not {min_fraction}")
    width = 2 * half_width + 1
    padded = f"space({half_width}) || {flags} || space({half_width})"
    frames = f"regexp_extract_all({padded}, '(?=(.{{{width}}})).')"
    fraction_set = (
        f"({width} - octet_length(replace(frame, '1'))) / octet_length(trim(frame))"
    )
    votes = f"transform({frames}, frame -> if({fraction_set} >= {literal(min_fraction)}, '1', '0'))"
    return expr(f"if({flags} RLIKE '01|10', array_join({votes}, ''), {flags})")


def _split_runs_sql(chars: str) -> str:
    return rf"regexp_extract_all({chars}, r'(.)\1*+', 0)"


def split_runs(chars: str) -> Column:
    """Split a string into maximal runs of the same character, in order."""
    return expr(_split_runs_sql(chars))


def runs_with_bounds(chunks: str) -> Column:
    """Return each run's ``letter``, ``start`` and ``end``.

    ``chunks`` is an array of structs with ``minute`` and ``letters`` fields.
    """
    empty_array = (
        "CAST(array() AS array<struct<letter: string, start: bigint, `end`: bigint>>)"
    )
    start = "coalesce(try_element_at(found, -1).end, piece.minute)"
    run = f"(left(run, 1) AS letter, {start} AS start, {start} + length(run) AS `end`)"
    chunk_runs = f"aggregate({_split_runs_sql('piece.letters')}, {empty_array}, (found, run) -> found || array({run}))"
    return expr(f"flatten(transform({chunks}, piece -> {chunk_runs}))")


def fill_gaps(flags: str, max_gap: int) -> Column:
    """Fill gaps of up to ``max_gap`` zeros that have a set flag on both sides."""
    if max_gap < 1:
        return expr(flags)
    # Match a zero that starts such a gap or directly follows the previous match.
    gap_pattern = rf"(?:(?<=1)(?=0{{1,{max_gap}}}1)|\G(?!\A))0"
    return expr(f"regexp_replace({flags}, r'{gap_pattern}', '1')")


def keep_long_runs(flags: str, min_length: str | int) -> Column:
    """Clear runs shorter than ``min_length``."""
    filtered_run = f"if(length(run) >= {min_length}, run, repeat('0', length(run)))"
    return expr(
        f"array_join(transform({_split_runs_sql(flags)}, run -> {filtered_run}), '')"
    )


def _expand_runs_sql(chars: str, run_value: str) -> str:
    repeated = f"array_repeat(bigint({run_value}), length(run))"
    return f"flatten(transform({_split_runs_sql(chars)}, (run, i) -> {repeated}))"


def run_ids(chars: str) -> Column:
    """Return an array with the 1-based run ID of each position."""
    return expr(_expand_runs_sql(chars, "i + 1"))


def continued_run_ids(chunks: str) -> Column:
    """Return `run_ids` across chunks, each with ``letters`` and a ``runs_before`` offset."""
    chunk_run_ids = _expand_runs_sql("piece.letters", "piece.runs_before + i + 1")
    return expr(f"flatten(transform({chunks}, piece -> {chunk_run_ids}))")


def run_starts(chunks: str) -> Column:
    """Flag the positions that start a run, except where a chunk ``continues`` the previous run."""
    run_flags = (
        "array(i > 0 OR NOT piece.continues) || array_repeat(false, length(run) - 1)"
    )
    chunk_flags = f"flatten(transform({_split_runs_sql('piece.letters')}, (run, i) -> {run_flags}))"
    return expr(f"flatten(transform({chunks}, piece -> {chunk_flags}))")


def run_lengths(flags: str) -> Column:
    """Return an array with the run length at each set position, and 0 elsewhere."""
    return expr(_expand_runs_sql(flags, "if(startswith(run, '1'), length(run), 0)"))
