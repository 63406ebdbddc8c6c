SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS prediction
FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
