"""Small edge-case versions of the service's tables. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_VECTOR = pa.list_(pa.float64())
_LINE_SCHEMA = {"line_id": _ID, "file_name": _TEXT, "raw_line": _TEXT}
SCHEMAS = {
    "ratings": {
        "user_id": _ID,
        "movie_id": _ID,
        "rating": pa.float64(),
        "rated_at": _ID,
    },
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "tags": {"user_id": _ID, "movie_id": _ID, "tag": _TEXT, "tagged_at": _ID},
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "tag_lines": _LINE_SCHEMA,
    "link_lines": _LINE_SCHEMA,
    "user_factors": {"user_id": _ID, "features": _VECTOR},
    "movie_factors": {"movie_id": _ID, "features": _VECTOR},
    "old_user_factors": {"user_id": _ID, "features": _VECTOR},
    "old_movie_factors": {"movie_id": _ID, "features": _VECTOR},
    "request_messages": {
        "message_id": _ID,
        "msg_key": _TEXT,
        "msg_value": _TEXT,
        "sent_at": pa.timestamp("us"),
    },
}

USERS = [-(2**63), -5, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(1, 35)]
MOVIES = [-(2**63), -1, 0, 2**40, 2**63 - 2, 2**63 - 1, *range(1, 25)]
HOT_USER = USERS[4]

_TITLES = [None, "", "Ferry, The (1999)", 'Say "When" (2031)  ', "Open (2007-)"]
_TITLES += ["(1984) Again", "Кино (2031)", "a\\b (0042)"]
_GENRES = [
    None,
    "",
    "(unlisted)",
    "Spy|Spy||spy",
    "Farce| Spy",
    "Spy|Farce",
    "Épopée|\U0001f3ac|Ａ",
]
_TAGS = [
    None,
    "",
    "  ",
    " Slow ",
    "slow",
    "SLOW ",
    "\tslow",
    "É",
    "é",
    "two  words",
    "x" * 3000,
    "ａ",
    "\U0001f3ac",
]
_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "7.0",
    "1e3",
    "NaN",
    "+7",
    "007",
    "-0",
    "--4",
    " 3\t",
    "3 ",
    "3\x7f",
    "٣",
]
_EDGE_CASE_NUMBERS += ["4.", ".5", "4d", str(2**63)]
_MALFORMED_LINES = ["", " ", ",", ",,,", "1;2;3;4", "1", "1,2", '"', " ", "9" * 4000]
_MOVIE_LINES = [
    '{},"Ferry, The (1999)",Spy|Farce',
    '{},"Say ""When""",Spy,extra,"open',
    '"{}"," padded ","a,b"',
    '{}, "not quoted, this",Spy',
    '{},"never closed,Spy',
    '{},"closed" early,Spy',
    '{},"closed"",Spy',
    '{},Plain,"Spy"x',
    '{},back\\"slash, ',
    '{},"",""',
    "{},,Spy",
    "{},Dropped,",
    "{},Short",
]
_TAG_FIELDS = [
    '"slow,odd"',
    "a,b,,c",
    '" quoted "',
    '"""q"""',
    "“curly, too”",
    '"open',
    "",
    " É ",
]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    catalog_ids = [*MOVIES[::2], *MOVIES[1:9:2], 900]
    return {
        "ratings": _generate_ratings(rng),
        "movies": [
            (movie, rng.choice(_TITLES), rng.choice(_GENRES)) for movie in catalog_ids
        ],
        "tags": [
            (rng.choice([*USERS, 901]), rng.choice(MOVIES[:6]), rng.choice(_TAGS), i)
            for i in range(300)
        ],
        **_generate_delivery(rng),
        "user_factors": _generate_vectors(rng, [*USERS[:28], 902], 3),
        "movie_factors": _generate_vectors(rng, [*MOVIES[:24], 903], 3),
        "old_user_factors": _generate_vectors(rng, USERS[3:33], 1),
        "old_movie_factors": _generate_vectors(rng, MOVIES[2:6], 1),
        "request_messages": _generate_messages(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_user(rng: random.Random) -> int:
    return HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)


def _random_rating(rng: random.Random) -> float:
    return (
        rng.choice([-1.0, 0.0, 3.7, 10.0])
        if rng.random() < 0.05
        else rng.randint(1, 10) / 2
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    """Generate ratings where both boundaries of the time-based split fall within one run of duplicate rows."""
    old_times = [-(2**31), -1, 0, *(1_500_000_000 + 900_000 * i for i in range(20))]
    new_times = [
        2**31 - 1,
        1_614_556_799,
        1_614_556_800,
        *(1_600_000_001 + 2_000_000 * i for i in range(9)),
    ]
    rows = [
        (
            _random_user(rng),
            rng.choice(MOVIES[:-3]),
            _random_rating(rng),
            rng.choice(old_times),
        )
        for _ in range(450)
    ]
    rows += [
        (
            _random_user(rng),
            rng.choice(MOVIES),
            _random_rating(rng),
            rng.choice(new_times),
        )
        for _ in range(250)
    ]
    rows += [(HOT_USER, MOVIES[3], 4.5, 1_600_000_000)] * 300
    rows += [(500 + i // 2, 500 + (i + 1) // 2, 3.0, 5) for i in range(21)]
    rows += [
        (600, 600, 2.0, 6),
        (700, MOVIES[0], 5.0, new_times[3]),
        (701, 701, 4.0, new_times[3]),
    ]
    rng.shuffle(rows)
    return rows


def _generate_vectors(rng: random.Random, ids: list[int], rank: int) -> list[tuple]:
    """Generate vectors from few distinct values to force duplicates and tied scores. The third vector is all zeros."""
    vectors = [[rng.choice([-0.5, 0.25, 1.0, 1.5]) for _ in range(rank)] for _ in ids]
    vectors[2] = [0.0] * rank
    return list(zip(ids, vectors))


def _corrupt_line(rng: random.Random, fields: list, separator: str) -> str:
    values = [str(field) for field in fields]
    if rng.random() < 0.25:
        values[rng.randrange(len(values))] = rng.choice(_EDGE_CASE_NUMBERS)
    return separator.join(values + rng.choice([[]] * 8 + [[""], ["web", "7"], [" "]]))


def _generate_delivery(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_rating() -> list:
        timestamp = rng.choice(
            [-(2**63), 0, 1_500_000_000, 1_600_000_000, 2**31 - 1, 2**62]
        )
        return [_random_user(rng), rng.choice(MOVIES), _random_rating(rng), timestamp]

    def generate_tag() -> list:
        return [
            rng.choice([*USERS, 904]),
            rng.choice(MOVIES),
            rng.choice(_TAG_FIELDS),
            9,
        ]

    def generate_link() -> list:
        return [
            rng.choice([*MOVIES, 905]),
            f"{rng.randrange(999):07d}",
            rng.randrange(999),
        ]

    def build_line_rows(header: str, clean: list[str], dirty: list[str]) -> list[tuple]:
        file_lines = [
            ("Clean part.txt", line) for line in [header, *clean, f"{clean[0]},"]
        ]
        file_lines += [
            ("_a/b=100%.txt", line)
            for line in [header, f"{header} ", *dirty, *_MALFORMED_LINES]
        ]
        file_lines += [("only-header.txt", header), ("", clean[0])]
        rows = [(3 * i - 50, *line) for i, line in enumerate(file_lines)]
        rng.shuffle(rows)
        return rows

    def generate_feed(header: str, generate_fields, count: int) -> list[tuple]:
        clean = [",".join(map(str, generate_fields())) for _ in range(count // 2)]
        return build_line_rows(
            header,
            clean + clean[:2],
            [_corrupt_line(rng, generate_fields(), ",") for _ in range(count)],
        )

    clean_movies = [
        f'{movie},"Ferry, The (1999)",Spy|Farce' for movie in [*MOVIES[:20], 906]
    ]
    dirty_movies = [line.format(rng.choice(MOVIES[8:24])) for line in _MOVIE_LINES * 2]
    return {
        "rating_lines": generate_feed(
            "userId,movieId,rating,timestamp", generate_rating, 400
        ),
        "movie_lines": build_line_rows(
            "movieId,title,genres", clean_movies, dirty_movies
        ),
        "tag_lines": generate_feed("userId,movieId,tag,timestamp", generate_tag, 120),
        "link_lines": generate_feed("movieId,imdbId,tmdbId", generate_link, 40),
    }


def _generate_messages(rng: random.Random) -> list[tuple]:
    """Generate out-of-order messages with timestamps spanning a North American DST transition, plus one before 1970."""
    start_time = datetime(2025, 3, 9, 0, 59, 55)
    offsets = (
        timedelta(
            seconds=rng.randrange(60) * 355, microseconds=rng.choice([0, 999_999])
        )
        for _ in range(80)
    )
    timestamps = [start_time + offset for offset in offsets]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 58, 500_000))
    values = [
        _corrupt_line(
            rng, [_random_user(rng), rng.choice(MOVIES), _random_rating(rng)], "|"
        )
        for _ in range(500)
    ]
    values += [
        None,
        "",
        "|",
        "902",
        "907|1|4",
        "907|2",
        "1,2,3.0",
        "9" * 4000,
        f"{HOT_USER}|1|2.5",
    ]
    rows = [
        (7 * i - 99, rng.choice(["test", None]), value, rng.choice(timestamps))
        for i, value in enumerate(values)
    ]
    rng.shuffle(rows)
    return rows
