SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS place, user_id, score
FROM (SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score FROM user_factors u, movie_factors m)
QUALIFY place <= 5
