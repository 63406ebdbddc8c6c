WITH findings(check_name, user_id) AS (
    SELECT 'all_rows', user_id FROM ratings
    UNION ALL SELECT 'off_scale', user_id FROM ratings WHERE rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
    UNION ALL SELECT 'no_time', user_id FROM ratings WHERE rated_at <= 0
    UNION ALL SELECT 'unlisted_movie', user_id FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', user_id FROM ratings
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) > 1
    UNION ALL SELECT 'repeated_pair', user_id FROM ratings
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id) > 1
), checks(check_name) AS (
    VALUES ('all_rows'), ('off_scale'), ('no_time'), ('unlisted_movie'), ('repeated_row'), ('repeated_pair')
)
SELECT check_name, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users
FROM checks LEFT JOIN findings USING (check_name) GROUP BY check_name
