"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ref row count size shard start end family hash bucket leader content digest label id key weight toxic score "
    "verdict spans kept ids sketch chance copies target n_chars n_bytes n_tokens text_hash is_repeated a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "Don't  STOP'S 12.5, ok...\n\nİstanbul ΟΔΥΣΣΕΥΣ straße é ́x ﬁn",
    "no break em\u0085next\u001cfile​zero \x00nul",
    "日本語のテキスト、句読点。 😀👩‍💻 ١٢٣ ½",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <s></s><unk> ▁low▁line",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!!                        x",
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_df(spark, schema, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .coalesce(3)
    )


def random_words(rng: Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(n_words)]


def apply_random_edits(rng: Random, words: Sequence[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }
