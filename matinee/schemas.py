"""Schemas of the service's tables and messages. IDs are 64-bit and timestamps are UTC."""

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
MOVIES = "movie_id BIGINT, title STRING, genres STRING"
TAGS = "user_id BIGINT, movie_id BIGINT, tag STRING, tagged_at BIGINT"
LINKS = "movie_id BIGINT, imdb_id BIGINT, tmdb_id BIGINT"

LINES = "line_id BIGINT, file_name STRING, raw_line STRING"
QUARANTINE = "feed STRING, file_name STRING, raw_line STRING, reason STRING"

SPLIT_RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
DEFAULT_LIST = "place INT, movie_id BIGINT, title STRING, n_ratings BIGINT"

USER_FACTORS = "user_id BIGINT, features ARRAY<DOUBLE>"
MOVIE_FACTORS = "movie_id BIGINT, features ARRAY<DOUBLE>"
LISTS = "user_id BIGINT, place INT, movie_id BIGINT, score DOUBLE"

MESSAGES = "message_id BIGINT, msg_key STRING, msg_value STRING, sent_at TIMESTAMP_NTZ"

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "catalog": MOVIES,
    "tags": TAGS,
    "links": LINKS,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "tag_lines": LINES,
    "link_lines": LINES,
    "quarantine": QUARANTINE,
    "train": SPLIT_RATINGS,
    "training": SPLIT_RATINGS,
    "test": SPLIT_RATINGS,
    "popular_movies": DEFAULT_LIST,
    "default_list": DEFAULT_LIST,
    "request_messages": MESSAGES,
}
