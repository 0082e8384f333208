"""Re-Pair grammar compression (Larsson and Moffat, 1999) for one shard of token ids.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. To allow vectorization,
each pass replaces all pairs that meet a decreasing count threshold. Overlaps resolve to the more frequent pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playmill.llm.arrays import run_start_mask, lengths_to_offsets

# Storing a rule costs about three symbols, so replacing a less frequent pair saves no space.
MIN_USES = 4

# Sparse offset index interval, in symbols. The index allows seeking without summing all preceding lengths.
MARK_SPACING = 256

# The threshold drops by this factor per pass. At its minimum, passes continue while the fraction saved tops _MIN_GAIN.
_FREQUENCY_RATIO = 6
_MIN_GAIN = 0.03

_SLOT_BITS = 18
_SLOT_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A straight-line grammar for a sequence of token ids.

    Terminal symbol ``s`` maps to the id ``terminals[s]``. Higher symbols are rules, which expand to their entry in
    ``lefts`` followed by their entry in ``rights``. ``lengths`` holds each symbol's expanded length, and ``marks``
    holds the uncompressed offset of every ``MARK_SPACING``-th symbol of the compressed ``sequence``.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the token ids in ``[start, end)``, expanding only the rules that overlap that range."""
        start_mark, end_mark = np.searchsorted(
            self.marks, [start, end], side="right"
        ).tolist()
        symbols = self.sequence[
            (start_mark - 1) * MARK_SPACING : end_mark * MARK_SPACING
        ].astype(np.intp)
        lengths = self.lengths.astype(np.intp)
        size = end - start
        offsets = lengths_to_offsets(lengths[symbols]) + (
            int(self.marks[start_mark - 1]) - start
        )
        exceeds_range = offsets[0] < 0 or offsets[-1] > size
        offsets = offsets[:-1]
        token_ids = np.empty(size, np.uint32)
        while len(symbols):
            if exceeds_range:
                overlaps_range = (offsets < size) & (offsets + lengths[symbols] > 0)
                symbols = symbols[overlaps_range]
                offsets = offsets[overlaps_range]
            is_rule = symbols >= len(self.terminals)
            leaves = np.flatnonzero(~is_rule)
            rules = np.flatnonzero(is_rule)
            token_ids[offsets[leaves]] = self.terminals[symbols[leaves]]
            offsets = offsets[rules]
            rules = symbols[rules] - len(self.terminals)
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.intp
            )
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rules)]]]
            )
        return token_ids


def _select_frequent_pairs(
    pairs: np.ndarray, previous_threshold: int
) -> tuple[np.ndarray, int]:
    """Return this pass's candidate pairs in descending frequency order, and the count threshold they meet."""
    sorted_pairs = np.sort(pairs)
    # Drop the first MIN_USES - 1 occurrences of each pair, which filters out infrequent pairs entirely.
    sorted_pairs = sorted_pairs[MIN_USES - 1 :][
        sorted_pairs[MIN_USES - 1 :] == sorted_pairs[: 1 - MIN_USES]
    ]
    run_starts = np.flatnonzero(run_start_mask(sorted_pairs))
    counts = np.diff(run_starts, append=len(sorted_pairs)) + MIN_USES - 1
    threshold = max(
        MIN_USES, min(previous_threshold, counts.max(initial=0)) // _FREQUENCY_RATIO
    )
    frequent = np.flatnonzero(counts >= threshold)
    return (
        sorted_pairs[
            run_starts[frequent[np.argsort(-counts[frequent], kind="stable")]]
        ],
        threshold,
    )


def _find_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of candidate pairs. A hash collision defers the rarer pair to a later pass."""
    bit_width = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(_SLOT_MULTIPLIER >> (64 - bit_width))
    slots, ranks = np.unique(
        candidates * multiplier >> (bit_width - _SLOT_BITS), return_index=True
    )
    rank_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
    rank_by_slot[slots] = ranks
    slots = pairs * multiplier >> (bit_width - _SLOT_BITS)
    positions = np.flatnonzero(candidates[rank_by_slot].take(slots) == pairs)
    return positions, rank_by_slot.take(slots[positions])


def _non_overlapping_mask(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return indices of occurrences to replace, preferring the lower rank on overlap and alternating in runs (aaaa)."""
    is_adjacent = np.diff(positions) == 1
    is_selected = np.ones(len(positions), bool)
    is_selected[1:] &= ~(is_adjacent & (ranks[:-1] < ranks[1:]))
    is_selected[:-1] &= ~(is_adjacent & (ranks[1:] < ranks[:-1]))
    run_indices = np.flatnonzero(is_adjacent & (ranks[1:] == ranks[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(
            run_start_mask(run_indices - np.arange(len(run_indices))), run_indices, 0
        )
    )
    is_selected[run_indices[(run_indices - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress one or more token ids into a grammar. Symbols are 16-bit unless terminals use over half that range."""
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present)
    bits = 16 if len(terminals) <= 1 << 15 else 32
    symbol_type = np.dtype(f"u{bits // 8}")
    pair_type = np.dtype(f"u{bits // 4}")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_type)[token_ids]
    lengths = np.ones(len(terminals), np.int64)
    rules = np.empty(0, pair_type)
    threshold, gain = len(token_ids), 1.0
    while threshold > MIN_USES or gain > _MIN_GAIN:
        pairs = (sequence[:-1].astype(pair_type) << bits) | sequence[1:]
        candidates, threshold = _select_frequent_pairs(pairs, threshold)
        if not len(candidates := candidates[: (1 << bits) - len(lengths)]):
            break
        positions, ranks = _find_occurrences(pairs, candidates)
        selected = _non_overlapping_mask(positions, ranks)
        # Skip pairs that have too few occurrences left after overlaps are resolved.
        is_frequent = (
            np.bincount(ranks[selected], minlength=len(candidates)) >= MIN_USES
        )
        selected = selected[is_frequent[ranks[selected]]]
        sequence[positions[selected]] = (len(lengths) + np.cumsum(is_frequent) - 1)[
            ranks[selected]
        ]
        gain = len(selected) / len(sequence)
        sequence = np.delete(sequence, positions[selected] + 1)
        new_rules = candidates[is_frequent]
        rules = np.append(rules, new_rules)
        lengths = np.append(
            lengths, lengths[new_rules >> bits] + lengths[new_rules.astype(symbol_type)]
        )
    marks = lengths_to_offsets(lengths[sequence])[:-1:MARK_SPACING]
    return Grammar(
        terminals,
        (rules >> bits).astype(symbol_type),
        rules.astype(symbol_type),
        lengths,
        sequence,
        marks,
    )
