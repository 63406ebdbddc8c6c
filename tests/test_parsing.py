"""Tests for parsing individual raw input lines. All lines, including the malformed ones, are synthetic."""

import pytest

from matinee.operators import parsing
from matinee.operators.parsing import (
    HEADER,
    MALFORMED,
    TRAILING_COMMA,
    loaded_rows,
    get_rejected_lines,
)
from tests.helpers import assert_rows, create_df

EXPECTED_PARSE_RESULTS = {
    parsing.RATINGS: {
        "1,31,2.5,1500000123": (1, 31, 2.5, 1500000123),
        " +1,\t031 ,11,-5,web": (1, 31, 11.0, -5),
        "1,31,2.5,9, ": (1, 31, 2.5, 9),
        "userId,movieId,rating,timestamp": HEADER,
        "userId,movieId,rating,timestamp ": MALFORMED,
        "1,31,2.5,9,": TRAILING_COMMA,
        "1,x,2.5,9": MALFORMED,
        "1,31,NaN,9": MALFORMED,
        f"1,{2**63},2.5,9": MALFORMED,
        "1,31,2.5": MALFORMED,
        "": MALFORMED,
    },
    parsing.MOVIES: {
        "10,Plain (1990),Spy": (10, "Plain (1990)", "Spy"),
        '11,"Ferry, The (1999)",Spy|Farce': (11, "Ferry, The (1999)", "Spy|Farce"),
        '12,"Say ""When""",Spy,"open': (12, 'Say "When"', "Spy"),
        '13, "not quoted, this",Spy': (13, '"not quoted', 'this"'),
        '14,back\\"slash, ': (14, 'back\\"slash', ""),
        "15,,Spy": (15, "", "Spy"),
        '16,"' + 'a"",' * 5000 + '",Spy': (16, 'a",' * 5000, "Spy"),
        "movieId,title,genres": HEADER,
        "17,Dropped,": TRAILING_COMMA,
        '18,"never closed,Spy': MALFORMED,
        '19,"closed" early,Spy': MALFORMED,
        "20,Short": MALFORMED,
    },
    parsing.TAGS: {
        "1,2,Slow Burn,9": (1, 2, "Slow Burn", 9),
        '1,2,"x,y,z",9': (1, 2, "xyz", 9),
        '1,2," a, b ",9': (1, 2, "a b", 9),
        "1,2,“curly”,9": (1, 2, "“curly”", 9),
        "1,2,3": (1, 2, "", 3),
        "userId,movieId,tag,timestamp": HEADER,
        "1,2,late,": TRAILING_COMMA,
        "1,2,timeless": MALFORMED,
        "1,2": MALFORMED,
    },
    parsing.LINKS: {
        "1,0052318,907": (1, 52318, 907),
        "2,3,4,more": (2, 3, 4),
        "movieId,imdbId,tmdbId": HEADER,
        "1,0052318,": TRAILING_COMMA,
        "1,0052318, ": MALFORMED,
        "1;2;3": MALFORMED,
    },
}


@pytest.mark.parametrize("feed", parsing.FEEDS, ids=lambda feed: feed.name)
def test_each_line_is_parsed_or_rejected_with_reason(spark, feed):
    cases = 2 * list(EXPECTED_PARSE_RESULTS[feed].items())
    lines_df = create_df(spark, "raw_line STRING", [(line,) for line, _ in cases])
    assert_rows(
        loaded_rows(lines_df, feed),
        [expected for _, expected in cases if isinstance(expected, tuple)],
    )
    assert_rows(
        get_rejected_lines(lines_df, feed),
        [
            (feed.name, line, expected)
            for line, expected in cases
            if isinstance(expected, str)
        ],
    )
