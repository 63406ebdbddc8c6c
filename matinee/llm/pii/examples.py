"""Synthetic training examples for an unlabeled corpus: generated values inserted into excerpts of the corpus.

Half of the values are PII and half are hard negatives that resemble PII. All values are randomly generated.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.corpus import valid_utf8_text
from matinee.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PREFILTER_PATTERN,
    iban_mod97,
)
from matinee.operators.sampling import sample_by_hash

N_EXAMPLES = 8000

_MAX_EXCERPTS = 1000
_TEXT_SAMPLE_SIZE = 4 * _MAX_EXCERPTS
_EXCERPT_CHARS = 120
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_ANNOTATED_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Placeholders: # digit, % hex digit, ^ uppercase letter, * letter or digit, ~ word, & capitalised word.
# Formats that are PII unless a preceding keyword indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "account": [
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "iban": [
        "DE00" + "#" * 18,
        "GB00^^^^" + "#" * 14,
        "ES00" + "#" * 20,
        "FR00" + "#" * 23,
    ],
    "telephone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "0## #### ####",
    ],
    "ssn": ["###-##-####"],
    "secret": [
        "*" * 32,
        "~_" + "*" * 36,
        "~-" + "*" * 24,
        "AKIA" + "^" * 16,
        "ASIA" + "^^^#" * 4,
        "ghp_" + "*" * 36,
    ],
    "device": ["%%:%%:%%:%%:%%:%%", "2%%%" + ":%%%%" * 7, "2%%%:%%%::%%%%:%%"],
    "mailbox": ["~ [at] ~ [dot] com", "~.~(at)~.org", "~ at ~ dot net", "~## @ ~.com"],
    "address": ["## & Street", "#### & & Avenue", "# & Road", "### & Lane"],
    "name": ["Mr. & &", "Dr. &", "Ms & &", "Mrs. &"],
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "account": ["#" * 8, "#" * 10, "#" * 12, "#" * 13],
    "telephone": ["#" * 7, "#" * 10, "#" * 11, "###-####", "### ### ###"],
    "ssn": ["#" * 9],
    "birthdate": ["1#.0#.19##", "0#/2#/19##", "19##-0#-1#", "20##-1#-0#", "#/#/20##"],
    "secret": [
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "~####",
        "^^" + "#" * 10,
        "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12,
    ],
}
# Formats that are never PII.
_NON_PII_TEMPLATES = [
    "19##-20##",
    "##-##",
    "###.##",
    "## ###",
    "##.###.###",
    "1#:3#:0#",
    "978-#-###-#####-#",
    "#.##########",
    "##/##",
    "~_v#_~",
    "~/~/####/~",
    "^^##" + "#" * 12,
    "##.####",
    "####x####",
    "~-#.##.#",
    "20##-0#-1#T1#:2#:3#",
]

_PLACEHOLDER_GENERATORS: dict[str, Callable[[Random], str]] = {
    "#": lambda rng: rng.choice(string.digits),
    "%": lambda rng: rng.choice("0123456789abcdef"),
    "^": lambda rng: rng.choice(string.ascii_uppercase),
    "*": lambda rng: rng.choice(string.ascii_letters + string.digits),
    "~": lambda rng: _random_word(rng),
    "&": lambda rng: _random_word(rng).title(),
}


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and PII ``spans``, using excerpts of up to 1,000 documents as context."""
    contexts = [excerpt.split() for excerpt in _sample_clean_excerpts(docs)] or [[]]

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(Random(seed), contexts[seed % len(contexts)])
                for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _ANNOTATED_SCHEMA)

    return docs.sparkSession.range(n_examples).mapInArrow(
        generate_batches, from_arrow_schema(_ANNOTATED_SCHEMA)
    )


def _sample_clean_excerpts(docs: DataFrame) -> list[str]:
    """Sample excerpts from distinct texts, excluding excerpts that match the PII prefilter.

    With only a limit, every partition would send a full sample, so the texts are first downsampled to a few thousand.
    """
    texts = sample_by_hash(
        docs.select(valid_utf8_text()), "text", _TEXT_SAMPLE_SIZE / max(1, docs.count())
    )
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS, lit(1))).cast("int")
        + 1
    )
    excerpts = texts.select(
        text_hash.alias("draw"),
        substring("text", start, _EXCERPT_CHARS).alias("excerpt"),
    ).distinct()
    sampled = (
        excerpts.where(~col("excerpt").rlike(PREFILTER_PATTERN))
        .orderBy("draw")
        .limit(_MAX_EXCERPTS)
    )
    return [row.excerpt for row in sampled.collect()]


def _generate_example(rng: Random, words: list[str]) -> dict:
    is_pii = rng.random() < 0.5
    has_keyword = rng.random() < 0.6
    if has_keyword:
        templates = rng.choice([_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES])
    else:
        templates = _UNAMBIGUOUS_TEMPLATES if is_pii else _AMBIGUOUS_TEMPLATES
    kind = rng.choice(
        [kind for kind in templates if is_pii or kind in _AMBIGUOUS_TEMPLATES]
    )
    if is_pii or rng.random() < 0.65:
        value = _fill_template(rng, rng.choice(templates[kind]))
    else:
        value = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
    if kind == "iban":
        value = _with_iban_check_digits(rng, value)
    if kind in _AMBIGUOUS_TEMPLATES and rng.random() < 0.1:
        value = value.upper()

    prefix = ""
    if has_keyword:
        prefix = rng.choice(CONTEXT_KEYWORDS[kind] if is_pii else NON_PII_KEYWORDS)
        prefix += rng.choice([" ", ": ", " is ", " number ", "=", ' = "', ': "'])
    insert_at = rng.randint(0, len(words))
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join(
        [
            '"' if prefix.endswith('"') else rng.choice(["", "", ".", ","]),
            *words[insert_at:],
        ]
    )
    spans = [(kind, len(before), len(before) + len(value))] if is_pii else []
    return {"text": before + value + after, "spans": spans}


def _fill_template(rng: Random, template: str) -> str:
    return "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfklmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _with_iban_check_digits(rng: Random, iban: str) -> str:
    iban = f"{iban[:2]}{98 - iban_mod97(iban):02}{iban[4:]}"
    return rng.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )
