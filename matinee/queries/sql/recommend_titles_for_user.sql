-- uses: recommend_all_to_database
WITH first_users AS (SELECT DISTINCT user_id FROM recommend_all_to_database ORDER BY user_id LIMIT 139)
SELECT user_id, place, movie_id, score, title FROM recommend_all_to_database LEFT JOIN movies USING (movie_id)
WHERE user_id = (SELECT max(user_id) FROM first_users)
