-- uses: train_rows
WITH trained(side, entity_id, n) AS (
    SELECT 'user', user_id, count(*) FROM train_rows GROUP BY user_id
    UNION ALL SELECT 'movie', movie_id, count(*) FROM train_rows GROUP BY movie_id
), vectors(side, entity_id, features) AS (
    SELECT 'user', user_id, features FROM user_factors UNION ALL SELECT 'movie', movie_id, features FROM movie_factors
)
SELECT side, entity_id, CASE
    WHEN features IS NULL THEN 'no_vector'
    WHEN n IS NULL THEN 'not_in_training'
    WHEN len(list_filter(features, lambda x: x <> 0)) = 0 THEN 'zero_vector'
END AS problem, coalesce(n, 0) AS n_ratings
FROM trained FULL JOIN vectors USING (side, entity_id) WHERE problem IS NOT NULL
