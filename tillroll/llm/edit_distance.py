"""Edit distance up to a small threshold, using only native Spark expressions. Characters are Unicode code points."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.expressions import let, powers_of_two, named_struct, shift_left

# The band of 2 * threshold + 1 diagonals, plus a carry bit, must fit in a long.
MAX_THRESHOLD = 30
# Any set of characters gives a valid lower bound. Frequent ones prune the most pairs.
COUNTED_LETTERS = (" eta", "oins", "hrdl", "ucb.", "fgwm", "p,vy")


def banded_distance(shorter: Column, longer: Column, threshold: int) -> Column:
    """Return the Levenshtein distance, capped at ``threshold + 1``.

    ``shorter`` must be no longer than ``longer``. The common prefix and suffix are stripped first. The rest takes
    one step per character, with the deltas along the diagonal band stored as bit vectors (Myers 1999, Hyyrö 2003).
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"threshold must be from 0 to {MAX_THRESHOLD}")
    distance = let(
        strip_common_affixes(shorter, longer),
        lambda pair: _sweep_band(pair[0], pair[1], threshold),
    )
    return F.when(
        F.length(longer) - F.length(shorter) > threshold, threshold + 1
    ).otherwise(distance)


def strip_common_affixes(first: Column, second: Column) -> Column:
    """Return both strings in an array with their common prefix and suffix removed. This preserves edit distance."""
    return _strip_prefix_and_reverse(_strip_prefix_and_reverse(F.array(first, second)))


def letter_sketch(text: Column) -> Column:
    """Count characters in 32 buckets, storing each count modulo 4 as a Gray code.

    An insertion or deletion flips exactly one bit, and a substitution flips at most two.
    """

    def increment_count(sketch: Column, char: Column) -> Column:
        bit_offset = F.ascii(char) % 32 * 2
        parity = (
            F.bit_count(
                sketch.bitwiseAND(shift_left(F.lit(3).cast("long"), bit_offset))
            )
            % 2
        )
        return sketch.bitwiseXOR(shift_left(F.lit(1).cast("long"), bit_offset + parity))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), increment_count)


def letter_pair_sketch(text: Column) -> Column:
    """Hash character bigrams into 64 parity bits. An insertion flips at most three, a substitution at most four."""

    def build_sketch(chars: Column) -> Column:
        buckets = F.transform(
            chars, lambda char, i: F.hash(F.get(chars, i - 1), char).bitwiseAND(63)
        )
        one = F.lit(1).cast("long")
        return F.aggregate(
            buckets,
            one,
            lambda sketch, bucket: sketch.bitwiseXOR(shift_left(one, bucket)),
        )

    return let(F.split(text, ""), build_sketch)


def letter_counts(text: Column) -> Column:
    """Count ``COUNTED_LETTERS``, storing each count modulo 32 as a 16-bit Johnson code, packed four per long.

    As in :func:`letter_sketch`, incrementing a count flips one bit, but this sketch is wide enough for many edits.
    """

    def encode_count(char: str, slot: int) -> Column:
        count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))
        johnson_code = F.shiftright(
            shift_left(F.lit(0xFFFF).cast("long"), count.bitwiseAND(31)), 16
        )
        return F.shiftleft(johnson_code.bitwiseAND(0xFFFF), 16 * slot)

    words = [
        reduce(
            lambda acc, code: acc.bitwiseOR(code), map(encode_count, chars, range(4))
        )
        for chars in COUNTED_LETTERS
    ]
    return named_struct(**{f"word_{i}": word for i, word in enumerate(words)})


def common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""

    def binary_search(strings: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            prefixes_match = F.left(strings[0], prefix_length + step) == F.left(
                strings[1], prefix_length + step
            )
            return F.when(prefixes_match, prefix_length + step).otherwise(prefix_length)

        return F.least(
            F.aggregate(powers_of_two(F.length(strings[0])), F.lit(0), extend_prefix),
            F.length(strings[0]),
        )

    return let(F.array(first, second), binary_search)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    def strip_and_reverse(strings: Column) -> Column:
        def reverse_suffixes(prefix_length: Column) -> Column:
            return F.transform(
                strings, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            )

        return let(common_prefix_length(strings[0], strings[1]), reverse_suffixes)

    return let(pair, strip_and_reverse)


def _sweep_band(shorter: Column, longer: Column, threshold: int) -> Column:
    band_mask = 2 ** (2 * threshold + 1) - 1

    def compute_distance(inputs: Column) -> Column:
        def process_column(state: Column, col_idx: Column) -> Column:
            vertical_pos = state["rises"]
            vertical_neg = state["falls"]
            char = F.get(inputs["across"], col_idx)
            match_bits = [
                F.when(
                    F.get(inputs["down"], col_idx + (bit - threshold)) == char, 2**bit
                )
                .otherwise(0)
                .cast("long")
                for bit in range(2 * threshold + 1)
            ]

            def compute_diagonal_zero(match_mask: Column) -> Column:
                carry_bits = (
                    match_mask.bitwiseAND(vertical_pos) + vertical_pos
                ).bitwiseXOR(vertical_pos)
                return (
                    carry_bits.bitwiseOR(match_mask)
                    .bitwiseOR(vertical_neg)
                    .bitwiseAND(band_mask)
                )

            def compute_next_state(diagonal_zero: Column) -> Column:
                horizontal_pos = vertical_neg.bitwiseOR(
                    F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
                )
                shifted_diagonal = F.shiftright(diagonal_zero, 1)
                return named_struct(
                    rises=diagonal_zero.bitwiseAND(vertical_pos)
                    .bitwiseOR(
                        F.bitwise_not(shifted_diagonal.bitwiseOR(horizontal_pos))
                    )
                    .bitwiseAND(band_mask),
                    falls=shifted_diagonal.bitwiseAND(horizontal_pos),
                    edits=state["edits"]
                    + (diagonal_zero.bitwiseAND(inputs["goal"]) == 0).cast("int"),
                )

            # Distances never decrease along a diagonal, so skip the remaining steps once a pair exceeds the threshold.
            next_state = let(
                let(reduce(operator.add, match_bits), compute_diagonal_zero),
                compute_next_state,
            )
            return F.when(state["edits"] > threshold, state).otherwise(next_state)

        below_diagonal_mask = F.lit(band_mask >> threshold << threshold).cast("long")
        initial_state = named_struct(
            rises=below_diagonal_mask, falls=F.lit(0).cast("long"), edits=F.lit(0)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(inputs["across"]) - 1),
            initial_state,
            process_column,
        )["edits"]

    target_diagonal_mask = shift_left(
        F.lit(1).cast("long"), threshold - (F.length(longer) - F.length(shorter))
    )
    return let(
        named_struct(
            down=F.split(shorter, ""),
            across=F.split(longer, ""),
            goal=target_diagonal_mask,
        ),
        compute_distance,
    )
