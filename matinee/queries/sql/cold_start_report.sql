-- uses: train_rows, test_rows
WITH flagged AS (
    SELECT user_id, movie_id,
        user_id IN (SELECT user_id FROM train_rows) AS user_known,
        movie_id IN (SELECT movie_id FROM train_rows) AS movie_known
    FROM test_rows
), cases(user_known, movie_known) AS (
    VALUES (true, true), (true, false), (false, true), (false, false)
)
SELECT user_known, movie_known, count(user_id) AS n_rows,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(user_id) / nullif((SELECT count(*) FROM test_rows), 0) AS row_share
FROM cases LEFT JOIN flagged USING (user_known, movie_known) GROUP BY user_known, movie_known
