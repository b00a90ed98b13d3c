"""Re-Pair grammar compression (Larsson and Moffat, 2000) for one shard of token ids.

Frequent pairs of adjacent symbols are replaced by new symbols until no pair saves enough to cover the cost of a rule.
Each pass replaces many pairs at once; when two occurrences overlap, the more frequent pair takes priority.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from tillroll.llm.batches import sizes_to_offsets

# A rule stores two symbols and a length, and each use saves one symbol.
MIN_USES = 4

_MAGIC = b"RPR1"
_ARRAY_HEADER = struct.Struct("<BQ")


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar.

    Symbol ``s`` is the token id ``alphabet[s]`` if ``s < len(alphabet)``, else the pair ``rules[s - len(alphabet)]``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as ``RPR1`` followed by the item width, item count and little-endian items of each array."""
        parts = [_MAGIC]
        for values in (self.alphabet, self.rules, self.rule_lengths, self.sequence):
            width = np.min_scalar_type(values.max(initial=0)).itemsize
            parts += [
                _ARRAY_HEADER.pack(width, values.size),
                values.astype(f"<u{width}").tobytes(),
            ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, content: bytes) -> Grammar:
        if content[: len(_MAGIC)] != _MAGIC:
            raise ValueError("These bytes are not a token grammar")
        arrays, offset = [], len(_MAGIC)
        for _ in range(4):
            width, count = _ARRAY_HEADER.unpack_from(content, offset)
            arrays.append(
                np.frombuffer(content, f"<u{width}", count, offset + _ARRAY_HEADER.size)
            )
            offset += _ARRAY_HEADER.size + width * count
        alphabet, rules, rule_lengths, sequence = arrays
        return cls(alphabet, rules.reshape(-1, 2), rule_lengths, sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using the rule lengths to skip symbols outside that range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(num_terminals, np.int64), self.rule_lengths.astype(np.int64)]
        )
        left_children, right_children = (
            np.ascontiguousarray(side, np.int64) for side in self.rules.T
        )
        offsets = sizes_to_offsets(lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        first = np.searchsorted(offsets, start, side="right") - 1
        last = np.searchsorted(offsets, stop)

        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last] - offsets[first]
        leaves = np.empty(offsets[last] - offsets[first], np.int64)
        while len(symbols):
            leaves[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols[nonterminals] - num_terminals
            positions = positions[nonterminals]
            left = left_children[rule_ids]
            symbols = np.concatenate([left, right_children[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return self.alphabet.astype("<u4")[
            leaves[start - offsets[first] : stop - offsets[first]]
        ]


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Compress ``ids`` into a grammar in which each rule replaces at least ``min_uses`` occurrences."""
    if min_uses < 2:
        raise ValueError("min_uses must be at least 2")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    symbols = (np.cumsum(is_present) - 1).take(ids)
    rules = [np.empty((0, 2), np.int64)]
    lengths = np.ones(len(alphabet), np.int64)

    # A pair's frequency never increases, so only revisit positions whose pair was frequent or is new.
    positions = np.arange(len(ids) - 1)
    while len(positions):
        positions, counts = _find_frequent_pairs(
            symbols, positions, len(lengths), min_uses
        )
        replaced, use_counts = _remove_overlaps(
            positions, counts, len(symbols), min_uses
        )
        if not len(replaced):
            break
        first_occurrences = replaced[sizes_to_offsets(use_counts)[:-1]]
        rules.append(
            np.column_stack(
                [symbols[first_occurrences], symbols[first_occurrences + 1]]
            )
        )
        symbols[replaced] = np.repeat(
            np.arange(len(use_counts)) + len(lengths), use_counts
        )
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        revisit_mask = np.zeros(len(symbols), bool)
        keep_mask = np.ones(len(symbols), bool)
        revisit_mask[positions] = revisit_mask[replaced - 1] = True
        keep_mask[replaced + 1] = False
        symbols = symbols[keep_mask]
        positions = np.flatnonzero(revisit_mask[keep_mask][:-1])
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], symbols)


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray, base: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs, grouped by pair, and the group sizes. ``positions`` must be ascending."""
    pairs = symbols[positions] * base + symbols[1:][positions]
    # In a run of one symbol the pair overlaps itself, so count only every other position.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    repeats = repeats[positions[repeats] == positions[repeats - 1] + 1]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    skipped = repeats[(repeats - run_starts) % 2 == 0]
    pairs[skipped] = -1

    pairs, positions = (
        values[len(skipped) :]
        for values in _sort_by_pair(pairs, positions, base * base)
    )
    counts = np.diff(
        np.flatnonzero(pairs[1:] != pairs[:-1]), prepend=-1, append=len(pairs) - 1
    )
    is_frequent = counts >= min_uses
    return positions[np.repeat(is_frequent, counts)], counts[is_frequent]


def _sort_by_pair(
    pairs: np.ndarray, positions: np.ndarray, pair_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``pairs``. Packing them into one integer key, when they fit, is ten times faster."""
    position_bits = int(positions[-1]).bit_length()
    if pair_limit.bit_length() + position_bits > 63:
        order = np.argsort(pairs, kind="stable")
        return pairs[order], positions[order]
    packed = np.sort(pairs << position_bits | positions)
    return packed >> position_bits, packed & (1 << position_bits) - 1


def _remove_overlaps(
    positions: np.ndarray, counts: np.ndarray, sequence_length: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep occurrences that outrank both neighbours, then drop pairs left with fewer than ``min_uses`` occurrences.

    Returns the remaining positions, still grouped by pair, and the group sizes.
    """
    # Break ties by hash so that a long repeated passage shrinks everywhere at once, rather than from one end.
    tiebreakers = np.arange(len(counts), dtype=np.uint32) * np.uint32(2654435761)
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts << 32 | tiebreakers)] = np.arange(1, len(counts) + 1)
    rank_at = np.zeros(sequence_length + 2, np.int32)
    rank_at[1:][positions] = np.repeat(ranks, counts)
    is_local_max = ((rank_at[1:-1] > rank_at[:-2]) & (rank_at[1:-1] > rank_at[2:]))[
        positions
    ]
    selected = np.flatnonzero(is_local_max)
    use_counts = np.diff(np.searchsorted(selected, sizes_to_offsets(counts)))
    is_frequent = use_counts >= min_uses
    return (
        positions[selected[np.repeat(is_frequent, use_counts)]],
        use_counts[is_frequent],
    )
