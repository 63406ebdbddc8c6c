-- uses: split_ratings_by_time, predictions
SELECT split_name, count(rating) AS n_rows, count(prediction) AS n_scored,
    avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM (VALUES ('train'), ('test')) sets(split_name)
LEFT JOIN split_ratings_by_time USING (split_name) LEFT JOIN predictions USING (user_id, movie_id)
GROUP BY split_name
