-- uses: train_rows, test_rows
SELECT 'train' AS split_name, user_id, movie_id, rating FROM train_rows
UNION ALL SELECT 'test', user_id, movie_id, rating FROM test_rows
