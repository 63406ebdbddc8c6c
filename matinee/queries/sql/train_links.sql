-- uses: train_rows
SELECT 'user' AS from_side, user_id AS from_id, 'movie' AS side, movie_id AS entity_id, rating FROM train_rows
UNION ALL SELECT 'movie', movie_id, 'user', user_id, rating FROM train_rows
