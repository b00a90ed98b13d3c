"""Locate mentions of possible identifiers (PII) in text, using only Spark expressions.

The patterns use possessive quantifiers and anchored starts. This does not change the matches, but keeps the runtime
linear and the stack depth constant on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.expressions import let, prefix_sums, named_struct

CANDIDATE_KIND = "identifier"
# Size of the context window on each side of a mention, in characters.
CONTEXT_CHARS = 80


class PiiFormat(NamedTuple):
    """A regex ``pattern`` and a ``check`` that validates its leftmost, non-overlapping matches."""

    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


# Well-known formats, then a catch-all for any token with a digit or an at sign (digit groups may be space-separated).
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CANDIDATE_KIND: PiiFormat(
        r"(?<![\p{L}0-9._%+@/-])[\p{L}._%+/-]*+[0-9@]"
        r"(?:[\p{L}0-9]++|[._%+@/-]++(?=[\p{L}0-9])|(?<=[0-9])[ ()]{1,2}(?=[0-9]))*+",
        lambda _: F.lit(True),
    ),
}
KINDS = list(PII_FORMATS)


def extract_mentions(text: Column, min_chars: int) -> Column:
    """Return an array of structs with ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``kind`` is an index into ``KINDS``; ``before`` and ``after`` hold the surrounding text. Offsets are in code points,
    with ``end`` exclusive. The array is null if the text cannot contain a mention. Tokens of kind ``CANDIDATE_KIND``
    must have at least ``min_chars`` characters.
    """
    formats = PII_FORMATS | {
        CANDIDATE_KIND: PII_FORMATS[CANDIDATE_KIND]._replace(
            check=lambda value: F.length(value) >= min_chars
        )
    }
    matches = [
        _find_format_matches(text, kind, pii_format)
        for kind, pii_format in enumerate(formats.values())
    ]
    return F.when(text.rlike("[0-9@]"), F.concat(*matches))


def context_words(text: Column) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0)


def _find_format_matches(text: Column, kind: int, pii_format: PiiFormat) -> Column:
    def locate_matches(values: Column, contexts: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return named_struct(
                kind=F.lit(kind),
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=F.right(contexts[i], F.lit(CONTEXT_CHARS)),
                after=F.left(contexts[i + 1], F.lit(CONTEXT_CHARS)),
            )

        # Spark does not return match offsets, so derive them from the lengths of the matches and the text between them.
        end_offsets = prefix_sums(
            F.transform(
                values, lambda value, i: F.length(contexts[i]) + F.length(value)
            )
        )
        return F.filter(
            F.transform(end_offsets, build_mention),
            lambda mention: pii_format.check(mention["value"]),
        )

    def split_and_locate(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pii_format.pattern)),
            lambda contexts: locate_matches(values, contexts),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pii_format.pattern), 0), split_and_locate
    )
