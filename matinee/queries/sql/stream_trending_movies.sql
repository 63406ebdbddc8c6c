-- uses: valid_messages
WITH counts AS (
    SELECT (floor(sent_second / 900)::BIGINT - back) * 900 AS window_start, movie_id, count(*) AS n_messages
    FROM valid_messages, range(4) quarters(back) GROUP BY 1, 2
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_messages DESC, movie_id)::INT AS place,
    movie_id, n_messages
FROM counts QUALIFY place <= 5
