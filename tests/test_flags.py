"""Test flag expressions against Python references on every sequence of up to eleven flags."""

from itertools import groupby, product

import pytest
from pyspark.sql.functions import struct

from pulsegrid.functions import flags

SEQUENCES = [
    "".join(bits) for size in range(1, 12) for bits in product("01", repeat=size)
]


def split_runs(sequence):
    return ["".join(run) for _, run in groupby(sequence)]


def reference_majority_filter(sequence, half_width, threshold):
    windows = [
        sequence[max(i - half_width, 0) : i + half_width + 1]
        for i in range(len(sequence))
    ]
    return "".join(
        str(int(window.count("1") / len(window) >= threshold)) for window in windows
    )


def reference_bridge_gaps(sequence, max_gap):
    def is_covered(index):
        prev_index = sequence.rfind("1", 0, index + 1)
        next_index = sequence.find("1", index)
        return (
            min(prev_index, next_index) >= 0 and next_index - prev_index - 1 <= max_gap
        )

    return "".join(str(int(is_covered(index))) for index in range(len(sequence)))


@pytest.fixture(scope="module")
def evaluate(spark):
    flags_df = spark.createDataFrame(
        [(sequence,) for sequence in SEQUENCES], "flags string"
    ).cache()
    return lambda expression: dict(flags_df.select("flags", expression).collect())


@pytest.mark.parametrize(
    ("half_width", "share"), [(5, 0.5), (2, 0.6), (0, 1), (3, 1 / 7)]
)
def test_rolling_majority(evaluate, half_width, share):
    expected = {
        sequence: reference_majority_filter(sequence, half_width, share)
        for sequence in SEQUENCES
    }
    assert evaluate(flags.rolling_majority("flags", half_width, share)) == expected


@pytest.mark.parametrize("max_gap", [0, 1, 2, 10])
def test_fill_gaps(evaluate, max_gap):
    expected = {
        sequence: reference_bridge_gaps(sequence, max_gap) for sequence in SEQUENCES
    }
    assert evaluate(flags.fill_gaps("flags", max_gap)) == expected


def test_run_ids_lengths_and_min_length_filter(evaluate):
    results = evaluate(
        struct(
            flags.run_ids("flags"),
            flags.run_lengths("flags"),
            flags.keep_long_runs("flags", 3),
        )
    )
    for sequence, (ids, lengths, filtered_flags) in results.items():
        assert ids == [
            run_id for run_id, run in enumerate(split_runs(sequence), 1) for _ in run
        ]
        assert lengths == [run.count("1") for run in split_runs(sequence) for _ in run]
        assert filtered_flags == "".join(str(int(length >= 3)) for length in lengths)


def test_flags_round_trip_through_positions(evaluate):
    positions = (
        "filter(sequence(-3, length(flags) - 4), p -> substr(flags, p + 4, 1) = '1')"
    )
    rebuilt = evaluate(flags.flags_from_positions(positions, "-3", "length(flags) - 4"))
    assert rebuilt == {sequence: sequence for sequence in SEQUENCES}
