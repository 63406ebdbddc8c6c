WITH dated AS (
    SELECT movie_id, title, try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT) AS release_year,
        count(rating) AS n_ratings
    FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY release_year DESC, n_ratings DESC, movie_id)::INT AS place, *
FROM dated WHERE release_year IS NOT NULL QUALIFY place <= 5
