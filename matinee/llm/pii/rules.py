"""Rule-based detection of the four PII kinds that can be identified by format alone."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only let a match start at the beginning of a run of its leading characters, keeping the search linear.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A detected PII span covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int
    confidence: float = 1.0


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD_PATTERN.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in RULE_KINDS for match in matches[kind]]


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` is 12 to 19 digits long and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, including those that start right after the previous match and would fail the lookbehind."""
    end = 0
    while match := _EMAIL_PATTERN.match(text, end) or _EMAIL_AT_BOUNDARY_PATTERN.search(
        text, end
    ):
        yield match
        end = match.end()


def _is_octet(digits: str) -> bool:
    return len(value := digits.lstrip("0")) <= 3 and int(value or 0) <= 255
