"""High-recall patterns that generate candidate PII spans, and the features used to classify them."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.boosting import N_BINS
from matinee.llm.pii.rules import Span, extract_digits, is_card_number


class CandidateGenerator(NamedTuple):
    kind: str
    pattern: re.Pattern


_TITLE_PATTERN = r"(?:Mr|Mrs|Ms|Dr|Prof)\.? "
_STREET_PATTERN = "(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Way|Place)"
# Access key prefixes of some widely used services.
_KEY_PREFIX_PATTERN = "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk_live_)"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

# Patterns for each PII kind. They overlap intentionally, and most matches in real text are false positives.
CANDIDATE_GENERATORS = [
    CandidateGenerator(kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        ("account", r"\b[0-9]{8,19}\b"),
        ("account", r"\b[0-9]{4}(?:[ -][0-9]{4,6}){2,3}\b"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        (
            "telephone",
            r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}\b",
        ),
        ("telephone", r"\b[0-9]{7,12}\b"),
        ("ssn", r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        (
            "birthdate",
            r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
        ),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+={0,2}",
        ),
        ("secret", rf"\b{_KEY_PREFIX_PATTERN}[\w-]{{16,}}+"),
        ("device", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
        (
            "mailbox",
            rf"\b[\w.+-]{{1,64}}(?: ?[\[(]at[\])] ?| @ | at (?=[\w-]+ dot ))[\w-]+(?:{_DOT_PATTERN}[a-z]+){{1,3}}",
        ),
        ("address", rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]+){{1,3}}? {_STREET_PATTERN}\b"),
        (
            "name",
            rf"(?:\b{_TITLE_PATTERN}|(?<=[Nn]ame is )|(?<=[Nn]ame: ))[A-Z][a-z]+(?: [A-Z][a-z]+)?",
        ),
    )
]

# The rules and the candidate generators only scan lines that match this pattern.
PREFILTER_PATTERN = rf"[0-9@]|:[A-Fa-f]+:|[\[(]at[\])]| dot |{_KEY_PREFIX_PATTERN}|{_TITLE_PATTERN}|[Nn]ame(?: is|:) "

# Keywords that typically precede each PII kind, and keywords that typically precede non-PII values.
CONTEXT_KEYWORDS = {
    "account": ("account", "acct", "card", "visa", "konto", "compte", "cuenta"),
    "iban": ("iban", "account", "bank", "transfer"),
    "telephone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "security", "taxpayer"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "passwd",
        "bearer",
        "passwort",
        "contraseña",
    ),
    "device": ("ip", "mac", "host", "client"),
    "mailbox": ("mail", "email", "contact", "write"),
    "address": ("address", "lives", "ship", "home"),
    "name": ("my", "patient", "customer", "dear", "signed"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "item",
    "isbn",
    "serial",
    "version",
    "build",
    "commit",
    "checksum",
    "hash",
    "timestamp",
    "published",
    "updated",
    "total",
    "pages",
    "product",
    "file",
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_ALL_CONTEXT_KEYWORDS = frozenset(
    keyword for keywords in CONTEXT_KEYWORDS.values() for keyword in keywords
)
_N_FEATURES = len(CANDIDATE_GENERATORS) + 21


def generate_candidates(text: str) -> tuple[list[Span], np.ndarray]:
    """Return all candidate spans in ``text`` and a feature matrix with one row per span."""
    spans, feature_rows = [], []
    for index, (kind, pattern) in enumerate(CANDIDATE_GENERATORS):
        for match in pattern.finditer(text):
            start, end = match.span()
            left_context = text[max(0, start - _CONTEXT_CHARS) : start]
            right_context = text[end : end + _CONTEXT_CHARS]
            generator_one_hot = [index == i for i in range(len(CANDIDATE_GENERATORS))]
            spans.append(Span(kind, start, end))
            feature_rows.append(
                [
                    *generator_one_hot,
                    *_extract_format_features(match[0]),
                    *_extract_context_features(kind, left_context, right_context),
                ]
            )
    return spans, np.minimum(
        np.array(feature_rows, np.int64).reshape(-1, _N_FEATURES), N_BINS - 1
    )


def iban_mod97(text: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if its check digits are valid (ISO 13616)."""
    return int("".join(str(int(char, 36)) for char in text[4:] + text[:4])) % 97


def _extract_format_features(value: str) -> list[int]:
    digits = extract_digits(value)
    groups = re.findall("[A-Za-z0-9]+", value) or [""]
    alphanumeric = "".join(groups)
    return [
        len(value),
        len(digits),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        len(set(value)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        len(re.findall("[0-9][A-Za-z]|[a-z][A-Z]", value)),
        int(digits[:1] or 10),
        re.fullmatch("[0-9A-Fa-f]+", alphanumeric) is not None,
        is_card_number(digits),
        15 <= len(alphanumeric) <= 34 and iban_mod97(alphanumeric) == 1,
        next(
            (
                index
                for index, separator in enumerate("(/:.- ", 1)
                if separator in value
            ),
            0,
        ),
    ]


def _extract_context_features(
    kind: str, left_context: str, right_context: str
) -> list[int]:
    preceding_words = _WORD_PATTERN.findall(left_context.lower())[::-1][:_CONTEXT_WORDS]
    return [
        _keyword_distance(preceding_words, CONTEXT_KEYWORDS[kind]),
        _keyword_distance(preceding_words, _ALL_CONTEXT_KEYWORDS),
        _keyword_distance(preceding_words, NON_PII_KEYWORDS),
        re.search(r"[=:]\W{0,4}$", left_context) is not None,
        left_context.endswith(('"', "'")),
        re.search(r"[0-9][ .,:/)-]{1,2}$", left_context) is not None,
        re.match(r"[ .,:/-][0-9]", right_context) is not None,
    ]


def _keyword_distance(words: list[str], keywords: Iterable[str]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in keywords),
        _CONTEXT_WORDS,
    )
