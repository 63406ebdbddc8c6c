-- uses: list_training_users, test_rows, predictions
SELECT coalesce(2 ** floor(log2(n_ratings)), 0)::BIGINT AS activity_band, count(DISTINCT user_id) AS n_users,
    count(*) AS n_rows, count(prediction) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM test_rows LEFT JOIN list_training_users USING (user_id) LEFT JOIN predictions USING (user_id, movie_id)
GROUP BY 1
