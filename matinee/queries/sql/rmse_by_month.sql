-- uses: predictions
WITH months AS (
    SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS rated_month, count(*) AS n_rows,
        count(prediction) AS n_scored, sum((rating - prediction) ** 2) AS total
    FROM ratings LEFT JOIN predictions USING (user_id, movie_id) GROUP BY 1
)
SELECT rated_month, n_rows, n_scored, sqrt(total / n_scored) AS rmse,
    sqrt(sum(total) OVER so_far / sum(n_scored) OVER so_far) AS running_rmse
FROM months WINDOW so_far AS (ORDER BY rated_month)
