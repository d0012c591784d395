"""Pattern-based PII detection for email addresses, IPv4 addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds are only an optimization: they stop the search from restarting at every character of a long run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def _is_ip_address(candidate: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in candidate.split(".")
    )


def is_card(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(candidate)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def is_phone(candidate: str) -> bool:
    """Return whether the candidate has the 10 to 15 digits of an international phone number."""
    return 10 <= len(_extract_digits(candidate)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each PII kind, sorted by start, then ``KINDS`` order."""
    matches_by_kind = (
        _find_emails(text),
        (match for match in _IP.finditer(text) if _is_ip_address(match[0])),
        (match for match in _CARD.finditer(text) if is_card(match[0])),
        (match for match in _PHONE.finditer(text) if is_phone(match[0])),
    )
    spans = [
        Span(kind, *match.span())
        for kind, matches in zip(KINDS, matches_by_kind)
        for match in matches
    ]
    return sorted(spans, key=lambda span: span.start)
