"""Detect direct identifiers (PII): e-mail addresses, IP addresses, card and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
    xxhash64,
)

from siftmill.llm.columns import let
from siftmill.llm.spans import find_spans


@dataclass(frozen=True)
class IdentifierPattern:
    """A regex ``pattern`` and a validator for its matches. Every match contains ``marker``."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    marker: str = ""

    def find(self, text: Column) -> Column:
        matches = find_spans(text, self.pattern, self.kind)
        valid_matches = F.filter(matches, lambda span: self.is_valid(span.value))
        return when(text.contains(self.marker), valid_matches).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent rescanning a
# long run of letters at every position, and a stack overflow on a long run of digits.
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        marker="@",
    ),
    IdentifierPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    IdentifierPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, marker="+"
    ),
)


def find_identifiers(text: Column) -> Column:
    """Return valid identifier spans, ordered by kind and start. Different kinds may overlap."""
    return concat(*[pattern.find(text) for pattern in IDENTIFIER_PATTERNS])


def entity_of(span: Column) -> Column:
    """Hash the normalised identifier, so that case and formatting variants get the same key."""
    is_number = span.kind.isin("card", "phone")
    return xxhash64(
        span.kind,
        when(is_number, _extract_digits(span.value)).otherwise(lower(span.value)),
    )
