-- uses: als_rank1_fixed_start
SELECT side, entity_id, count(*) AS n_ratings, factor
FROM (SELECT 'user' AS side, user_id AS entity_id FROM train_rows UNION ALL SELECT 'movie', movie_id FROM train_rows)
JOIN als_rank1_fixed_start USING (side, entity_id) GROUP BY ALL
