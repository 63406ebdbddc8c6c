-- uses: train_rows, test_rows
WITH means AS (
    SELECT rating, g, coalesce(user_mean, g) AS u, coalesce(movie_mean, g) AS m
    FROM (SELECT *, (SELECT avg(rating) FROM train_rows) AS g FROM test_rows)
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM train_rows GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train_rows GROUP BY 1) USING (movie_id)
), errors(predictor, rating, miss) AS (
    SELECT 'global_mean', rating, rating - g FROM means
    UNION ALL SELECT 'user_mean', rating, rating - u FROM means
    UNION ALL SELECT 'movie_mean', rating, rating - m FROM means
    UNION ALL SELECT 'user_and_movie', rating, rating - (u + m - g) FROM means
)
SELECT predictor, count(rating) AS n_test, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('global_mean'), ('user_mean'), ('movie_mean'), ('user_and_movie')) predictors(predictor)
LEFT JOIN errors USING (predictor) GROUP BY predictor
