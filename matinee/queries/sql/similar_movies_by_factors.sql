WITH vectors AS (
    SELECT *, sqrt(list_dot_product(features, features)) AS size FROM movie_factors WHERE size > 0
), nearest AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id,
        list_dot_product(a.features, b.features) / (a.size * b.size) AS similarity,
        row_number() OVER (PARTITION BY a.movie_id ORDER BY round(similarity, 9) DESC, b.movie_id)::INT AS place
    FROM vectors a JOIN vectors b ON a.movie_id <> b.movie_id QUALIFY place <= 5
)
SELECT nearest.movie_id, place, neighbour_id, similarity, title AS neighbour_title
FROM nearest LEFT JOIN movies ON movies.movie_id = neighbour_id
