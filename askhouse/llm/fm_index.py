"""A compressed word-level FM-index with vectorised search over batches of query passages.

Ferragina and Manzini, "Opportunistic data structures with applications", FOCS 2000; matching
statistics as in Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches
on compressed full-text indexes", SPIRE 2010.
"""

import numpy as np

from askhouse.llm.arrays import sizes_to_bounds, parent_indices

# Terminates each indexed passage. In a query passage it represents an out-of-vocabulary word.
SEPARATOR = 0

_LEAF = -1
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_bounds(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words.take(word_indices) & _LOW_BITS.take(positions & 63)
        )
        return self._ones_before.take(word_indices) + ones_in_word


class WaveletTree:
    """A weight-balanced wavelet tree for rank queries over the symbols 0, 1, ...

    There must be at least two symbols, and each must occur in the sequence.

    Nodes split by occurrence count rather than alphabet size, so frequent symbols have short paths
    and the size of the tree is close to the entropy of the sequence.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.smaller = cum_counts = sizes_to_bounds(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        levels, num_nodes = [], 0
        while len(low):
            num_nodes += len(low)
            sizes = cum_counts[high] - cum_counts[low]
            splits = np.searchsorted(cum_counts, cum_counts[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            bits = sequence >= np.repeat(splits, sizes)
            # The next level lists all left children, then all right children, excluding leaves.
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            children = np.where(
                is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF
            )
            levels.append((sizes, splits, bits, children.reshape(2, -1).T.ravel()))
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]
        sizes, self._splits, bits, self._children = map(np.concatenate, zip(*levels))
        self.size_in_bits = len(bits)
        self._bits = BitVector(bits)
        self._starts = sizes_to_bounds(sizes)
        self._ones_before = self._bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        query_indices = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_indices):
            ones = (
                self._bits.rank(self._starts[nodes] + positions)
                - self._ones_before[nodes]
            )
            go_right = symbols >= self._splits[nodes]
            positions = np.where(go_right, ones, positions - ones)
            nodes = self._children[2 * nodes + go_right]
            finished = np.flatnonzero(nodes == _LEAF)
            active = np.flatnonzero(nodes != _LEAF)
            if len(finished):
                ranks[:, query_indices[finished]] = positions.take(finished, axis=1)
                query_indices = query_indices[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks


class FmIndex:
    """An FM-index over a ragged array of the symbols 1, 2, ..., each of which must occur.

    ``labels`` has one entry per passage. Match lengths are capped at ``limit``. Neither the
    passages nor their suffix array are stored.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, labels: np.ndarray, limit: int
    ):
        text = np.insert(symbols, bounds[1:], SEPARATOR)
        suffix_array, lcp = _sort_suffixes(text)
        self.limit, self._rows = limit, len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        # Edge i lies between rows i - 1 and i. Its depth is their longest common prefix length.
        depths = np.concatenate([[-1], np.minimum(lcp, limit), [-1]])
        self._depths = depths.astype(np.min_scalar_type(-limit - 1))
        next_smaller = len(text) - _previous_smaller(self._depths[::-1])[::-1]
        self._rows_around = np.stack(
            [_previous_smaller(self._depths), next_smaller]
        ).astype(np.int32)
        is_new_window = self._depths[:-1] < limit
        row_labels = labels[
            parent_indices(bounds + np.arange(len(bounds)))[suffix_array]
        ]
        self._new_window = BitVector(is_new_window)
        self._least_labels = np.minimum.reduceat(
            row_labels, np.flatnonzero(is_new_window)
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest indexed match starting at each position of the query passages.

        Returns the match lengths and the smallest label among the passages containing each match.
        Labels are valid only where the length equals ``limit``.
        """
        lengths, first_rows = np.zeros((2, len(symbols)), np.int64)
        start, position = bounds[:-1], bounds[1:] - 1
        length = np.zeros_like(position)
        intervals = np.stack([length, length + self._rows])
        while len(active := np.flatnonzero(position >= start)):
            start = start[active]
            position = position[active]
            length = length[active]
            intervals, length, needs_retry = self._step(
                intervals.take(active, axis=1), length, symbols[position]
            )
            lengths[position], first_rows[position] = length, intervals[0]
            position = position - ~needs_retry
        return lengths, self._least_labels[self._new_window.rank(first_rows + 1) - 1]

    def _step(
        self, intervals: np.ndarray, length: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend a symbol to each match, given as a suffix array interval, by backward search.

        A non-empty match that can't be extended is truncated on the right and flagged for retry.
        """
        extended = self._preceding.smaller[symbols] + self._preceding.rank(
            symbols, intervals
        )
        found = (symbols != SEPARATOR) & (extended[0] < extended[1])
        intervals = np.where(found, extended, intervals)
        length = length + found
        edge = np.where(
            self._depths[intervals[0]] >= self._depths[intervals[1]],
            intervals[0],
            intervals[1],
        )
        depth = self._depths[edge]
        needs_retry = ~found & (length > 0)
        should_widen = needs_retry | (depth == self.limit)
        intervals = np.where(
            should_widen, self._rows_around.take(edge, axis=1), intervals
        )
        return (
            intervals,
            np.where(needs_retry, depth, np.minimum(length, self.limit)),
            needs_retry,
        )


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each separator gets a unique rank, so doubling stops at the length of the longest passage.
    """
    separator_ranks = np.cumsum(text == SEPARATOR)
    ranks = np.where(
        text == SEPARATOR, separator_ranks, text + separator_ranks[-1]
    ).astype(np.int32)
    ranks_by_level, num_distinct = [], 0
    while num_distinct < len(text):
        offset = 2 ** len(ranks_by_level)
        ranks_by_level.append(ranks)
        rank_pairs = ranks.astype(np.int64) << 32
        rank_pairs[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(rank_pairs)
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        )
        num_distinct = ranks[suffix_array[-1]]
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior element.

    The first and last elements are sentinels and must be smaller than all the others.
    """
    previous = np.arange(-1, len(values) - 1)
    active = np.arange(1, len(values) - 1)
    while len(active := active.compress(values[previous[active]] >= values[active])):
        previous[active] = previous[previous[active]]
    return previous
