"""A compressed FM-index (Ferragina and Manzini 2000) over short sequences, with vectorized multi-pattern search."""

from dataclasses import dataclass

import numpy as np

from starclean.llm.tokens import lengths_to_offsets, run_start_mask, expand_ranges


@dataclass(frozen=True)
class Sequences:
    """Sequences of positive ``symbols``, delimited by the offsets in ``bounds``. ``places`` gives corpus order."""

    symbols: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Sequences":
        lengths = np.diff(self.bounds)[indices]
        positions = expand_ranges(self.bounds[indices], lengths)
        return Sequences(
            self.symbols[positions], self.places[positions], lengths_to_offsets(lengths)
        )


class BitVector:
    """A bit vector with rank queries. Each integer packs a 32-bit block and the count of set bits before it."""

    def __init__(self, bits: np.ndarray):
        groups = np.packbits(
            np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
        ).view("<u4")
        cumulative_ones = lengths_to_offsets(np.bitwise_count(groups))
        self.groups = cumulative_ones[:-1] << 32 | groups
        self.zeros = len(bits) - cumulative_ones[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        groups = self.groups.take(positions >> 5)
        return (groups >> 32) + np.bitwise_count(groups & ((1 << (positions & 31)) - 1))


class WaveletTree:
    """Integers below ``limit`` as one bit vector per level, in the pointerless layout of Claude and Navarro (2012)."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for shift in reversed(range(int(limit).bit_length())):
            bits = values >> shift & 1 == 1
            self.levels.append((shift, BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(
        self, values: np.ndarray, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each interval, given as a (start, end) column, down to the leaf for its value.

        Return the leaf intervals, which cover the equal values, and the count of smaller values in each input interval.
        """
        smaller_counts = np.zeros(len(values), np.int64)
        for shift, level in self.levels:
            goes_right = values >> shift & 1
            ones = level.ones_before(intervals)
            zeros = intervals - ones
            smaller_counts += goes_right * (zeros[1] - zeros[0])
            intervals = zeros + goes_right * (level.zeros + ones - zeros)
        return intervals, smaller_counts


class FmIndex:
    """Wavelet trees over the Burrows-Wheeler transform and the corpus positions of the sorted suffixes."""

    def __init__(self, sequences: Sequences, alphabet: int):
        text = np.insert(sequences.symbols, sequences.bounds[1:], 0).astype(np.int32)
        suffix_array, self.shared = _build_suffix_array(text)
        self.parents = _parent_spans(self.shared)
        self.size = len(text)

        self.transform = WaveletTree(text[suffix_array - 1], alphabet)
        leaves, _ = self.transform.descend(
            np.arange(alphabet), np.zeros((2, alphabet), np.int64)
        )
        self.leaf_to_row = (
            lengths_to_offsets(np.bincount(text, minlength=alphabet))[:-1] - leaves[0]
        )

        self.places, position_ranks = np.unique(sequences.places, return_inverse=True)
        ranks_in_text = np.insert(position_ranks, sequences.bounds[1:], 0).astype(
            np.int32
        )
        self.origins = WaveletTree(ranks_in_text[suffix_array], len(self.places) + 1)

    def matching_statistics(self, patterns: Sequences) -> np.ndarray:
        """Return the length of the longest substring starting at each symbol that is indexed at an earlier position.

        Runs backward search on all patterns at once, as in Ohlebusch, Gog and Kügel (2010). A match that
        cannot be extended falls back to its parent interval: the longest prefix shared by more suffixes.
        """
        statistics = np.zeros(len(patterns.symbols), np.int64)
        position_ranks = np.searchsorted(self.places, patterns.places)
        starts = patterns.bounds[:-1]
        pos = patterns.bounds[1:] - 1
        spans = np.repeat([[0], [self.size]], len(pos), axis=1)
        lengths = np.zeros(len(pos), np.int64)
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            spans = spans.compress(active, axis=1)
            lengths = lengths[active]
            symbols = patterns.symbols[pos]
            extended_spans = (
                self.transform.descend(symbols, spans)[0] + self.leaf_to_row[symbols]
            )
            can_extend = (
                self.origins.descend(position_ranks[pos], extended_spans)[1] > 0
            )

            boundaries = np.where(
                self.shared[spans[0]] >= self.shared[spans[1]], spans[0], spans[1]
            )
            should_advance = can_extend | (lengths == 0)
            spans = np.where(
                can_extend, extended_spans, self.parents.take(boundaries, axis=1)
            )
            lengths = np.where(can_extend, lengths + 1, self.shared[boundaries])
            statistics[pos] = lengths
            pos = pos - should_advance
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each zero acts as a unique sequence terminator, so the longest sequence bounds the doubling.
    """
    is_terminator = text == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
    )
    suffix_array, levels = np.argsort(ranks), []
    while not run_start_mask(ranks[suffix_array]).all():
        keys = ranks << 32 | np.roll(ranks, -(1 << len(levels)))
        levels.append(ranks.astype(np.int32))
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _parent_spans(lcp: np.ndarray) -> np.ndarray:
    """Return the LCP interval of each pair of adjacent suffixes: all suffixes that share their common prefix."""
    spans = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for length in range(1, int(lcp.max()) + 1):
        equal_indices = np.flatnonzero(lcp == length)
        smaller_indices = np.flatnonzero(lcp < length)
        next_smaller = np.searchsorted(smaller_indices, equal_indices)
        spans[:, equal_indices] = (
            smaller_indices[next_smaller - 1],
            smaller_indices[next_smaller],
        )
    return spans
