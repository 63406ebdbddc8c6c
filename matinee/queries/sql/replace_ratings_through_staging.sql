-- uses: judged_lines, load_ratings
WITH attempts AS (
    SELECT attempt_no::INT AS attempt_no,
        attempt_no <> 2 OR NOT EXISTS (FROM judged_lines WHERE feed = 'ratings' AND reason = 'malformed') AS published
    FROM range(1, 5) AS numbers(attempt_no)
), contents AS (
    SELECT false AS is_delivered, user_id, movie_id, rating, rated_at FROM ratings
    UNION ALL SELECT true, user_id, movie_id, rating, rated_at FROM load_ratings
)
SELECT attempt_no, published, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM attempts LEFT JOIN contents ON is_delivered = (published AND attempt_no > 1)
GROUP BY attempt_no, published
