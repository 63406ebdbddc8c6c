-- uses: train_rows, score_test_ratings
SELECT count(DISTINCT (user_id, movie_id)) AS n_pairs, count(*) AS n_matches,
    sqrt(avg((scored.rating - prediction) ** 2)) AS rmse
FROM train_rows JOIN score_test_ratings scored USING (user_id, movie_id)
