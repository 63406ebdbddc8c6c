-- uses: test_rows, predictions
SELECT user_id, movie_id, rating, prediction FROM test_rows JOIN predictions USING (user_id, movie_id)
