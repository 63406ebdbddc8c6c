-- uses: train_rows
SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_no, count(*) AS n_ratings
FROM train_rows GROUP BY user_id
