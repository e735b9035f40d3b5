"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only the suffixes at *sample* positions are ranked up front. For any two positions, there is an
offset below `COVER_PERIOD` that maps both to sample positions. Any two suffixes can therefore be
compared using `COVER_PERIOD` bytes and one pair of ranks, however long their common prefix. The
suffix array can then be built one bucket at a time, holding only the sample and that bucket.
"""

from collections.abc import Iterator

import numpy as np

# Difference cover: every residue modulo the period is the difference of two members.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# A sort key packs a tie group's rank and five bytes into an int64, which limits the text length.
_KEY_BYTES = 5
_KEY_BITS = 8 * _KEY_BYTES
MAX_TEXT_BYTES = 1 << (63 - _KEY_BITS)


def _build_cover_offsets() -> np.ndarray:
    """Build a lookup table of the smallest offset that maps each pair of residues into the cover."""
    residues = np.arange(COVER_PERIOD)
    is_sampled = np.isin(
        (residues[:, None] + residues) % COVER_PERIOD, DIFFERENCE_COVER
    )
    return (is_sampled[:, None] & is_sampled).argmax(axis=2)


_COVER_OFFSETS = _build_cover_offsets()


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding window view with one ``dtype`` value at each byte offset where it fits."""
    n_windows = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(n_windows, dtype, np.ascontiguousarray(data), strides=(1,))


class _PartialSuffixOrder:
    """Partially sorted suffixes. ``first`` holds the start index of each suffix's tie group."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.first = np.zeros(len(suffixes), np.int64)
        self.tied = np.arange(len(suffixes))

    def tied_suffixes(self) -> np.ndarray:
        return self.suffixes[self.tied]

    def split_ties(self, keys: np.ndarray) -> None:
        """Sort within each tie group, given one key for each of the `tied_suffixes`."""
        tied = self.tied
        keys = self.first[tied] << _KEY_BITS | keys
        sort_order = np.argsort(keys)
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        self.suffixes[tied] = self.suffixes[tied[sort_order]]
        self.first[tied] = np.maximum.accumulate(tied * is_boundary[:-1])
        self.tied = tied[~(is_boundary[:-1] & is_boundary[1:])]


class SuffixSorter:
    """Sorts suffixes of a text by their first ``depth`` bytes. ``depth`` must be at least 8."""

    def __init__(self, text: np.ndarray, depth: int):
        if len(text) > MAX_TEXT_BYTES:
            raise ValueError(
                f"A block may have {MAX_TEXT_BYTES} bytes, not {len(text)}"
            )
        self._text, self._depth = text, depth
        self._words = sliding_byte_view(np.pad(text, (0, 2 * COVER_PERIOD)), ">u8")
        self._ranks = self._rank_sample()

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start positions, one bucket per leading byte."""
        first_bytes = self._text[suffixes]
        ends = np.cumsum(np.bincount(first_bytes))
        for bucket in np.split(
            suffixes[np.argsort(first_bytes, kind="stable")], ends[:-1]
        ):
            if len(bucket):
                order = self._by_leading_bytes(bucket)
                self._settle_by_sample(order)
                yield order.suffixes

    def has_equal_neighbour(self, bucket: np.ndarray) -> np.ndarray:
        """Flag suffixes in a sorted bucket that share a ``depth``-byte prefix with a neighbour."""
        last_words = self._words[bucket + self._depth - 8]
        pairs = np.flatnonzero(last_words[:-1] == last_words[1:])
        prefixes = sliding_byte_view(self._text, f"S{self._depth}")
        pairs = pairs[prefixes[bucket[pairs]] == prefixes[bucket[pairs + 1]]]
        is_duplicate = np.zeros(len(bucket), bool)
        is_duplicate[pairs] = is_duplicate[pairs + 1] = True
        return is_duplicate

    def _by_leading_bytes(self, suffixes: np.ndarray) -> _PartialSuffixOrder:
        order = _PartialSuffixOrder(suffixes)
        for offset in range(0, COVER_PERIOD, _KEY_BYTES):
            words = self._words[order.tied_suffixes() + offset]
            order.split_ties((words >> (64 - _KEY_BITS)).astype(np.int64))
        return order

    def _rank_sample(self) -> np.ndarray:
        """Rank sample suffixes by prefix doubling. Whole-period offsets stay within the sample."""
        positions = (
            np.arange(0, len(self._text), COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        order = self._by_leading_bytes(positions[positions < len(self._text)])
        ranks = np.zeros(len(self._text) + self._depth + COVER_PERIOD, np.int32)
        ranks[order.suffixes] = order.first + 1
        prefix_length = COVER_PERIOD
        while prefix_length < self._depth and len(tied := order.tied):
            order.split_ties(ranks[order.tied_suffixes() + prefix_length])
            ranks[order.suffixes[tied]] = order.first[tied] + 1
            prefix_length *= 2
        return ranks

    def _settle_by_sample(self, order: _PartialSuffixOrder) -> None:
        """Quicksort all tie groups at once by sample rank. Equal ranks imply a full-depth match."""
        rng = np.random.default_rng(0)
        while len(order.tied):
            suffixes = order.tied_suffixes()
            group_starts = order.first[order.tied]
            group_sizes = np.bincount(group_starts)[group_starts]
            pivots = order.suffixes[
                group_starts + (group_sizes * rng.random()).astype(np.int64)
            ]
            offsets = _COVER_OFFSETS[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            rank_diff = self._ranks[suffixes + offsets] - self._ranks[pivots + offsets]
            max_key = len(order.suffixes) + 1
            order.split_ties(
                np.where(rank_diff == 0, order.tied + 1, (rank_diff > 0) * max_key)
            )
