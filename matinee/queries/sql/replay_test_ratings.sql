-- uses: test_rows
SELECT pos_desc AS seq, 'test' AS msg_key, concat_ws('|', user_id, movie_id, rating) AS msg_value FROM test_rows
