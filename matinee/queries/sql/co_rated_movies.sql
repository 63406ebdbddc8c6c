WITH links AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_shared,
        count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS similarity
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id)::INT AS place,
    neighbour_id, n_shared, similarity
FROM pairs QUALIFY place <= 5
