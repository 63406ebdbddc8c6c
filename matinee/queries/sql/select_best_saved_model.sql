-- uses: test_rows, predictions
WITH scored AS (
    SELECT rating - prediction AS current_error, rating - list_dot_product(u.features, m.features) AS old_error,
        current_error + old_error IS NOT NULL AS common
    FROM test_rows LEFT JOIN predictions USING (user_id, movie_id)
    LEFT JOIN old_user_factors u USING (user_id) LEFT JOIN old_movie_factors m USING (movie_id)
), totals AS (
    SELECT count(old_error) AS n_old, count(current_error) AS n_current, count(*) FILTER (common) AS n_common,
        sqrt(avg(old_error ** 2) FILTER (common)) AS old_rmse,
        sqrt(avg(current_error ** 2) FILTER (common)) AS current_rmse,
        coalesce(current_rmse < old_rmse, false) AS current_wins
    FROM scored
)
SELECT 'old' AS model_name, n_old AS n_scored, n_common, old_rmse AS rmse, NOT current_wins AS is_best FROM totals
UNION ALL SELECT 'current', n_current, n_common, current_rmse, current_wins FROM totals
