-- uses: valid_messages
WITH scored AS (
    SELECT sent_second, rating - list_dot_product(u.features, m.features) AS miss
    FROM valid_messages LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT floor(sent_second / 3600)::BIGINT * 3600 AS window_start, count(*) AS n_valid, count(miss) AS n_scored,
    sqrt(avg(miss ** 2)) AS rmse
FROM scored GROUP BY 1
