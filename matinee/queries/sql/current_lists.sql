SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place, movie_id, score
FROM (SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score FROM user_factors u, movie_factors m)
QUALIFY place <= 5
