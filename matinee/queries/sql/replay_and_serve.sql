-- uses: test_rows, recommend_all_to_database, publish_popular_movies
WITH asked AS (SELECT user_id, count(*) AS n_served FROM test_rows GROUP BY user_id)
SELECT user_id, place, 'personal' AS route, movie_id, n_served FROM asked JOIN recommend_all_to_database USING (user_id)
UNION ALL
SELECT user_id, place, 'default', movie_id, n_served FROM asked, publish_popular_movies
WHERE user_id NOT IN (SELECT user_id FROM recommend_all_to_database)
