-- uses: requests, recommend_all_to_database, publish_popular_movies
WITH asked AS (SELECT message_id, user_id FROM requests WHERE user_id IS NOT NULL)
SELECT message_id, user_id, 'personal' AS route, place, movie_id, score, title
FROM asked JOIN recommend_all_to_database USING (user_id) LEFT JOIN movies USING (movie_id)
UNION ALL
SELECT message_id, user_id, 'default', place, movie_id, NULL, title FROM asked, publish_popular_movies
WHERE user_id NOT IN (SELECT user_id FROM recommend_all_to_database)
