-- uses: old_lists, current_lists
WITH kept AS (
    SELECT user_id, count(*) AS n_shared, count(*) FILTER (o.place = c.place) AS n_same_place
    FROM old_lists o JOIN current_lists c USING (user_id, movie_id) GROUP BY user_id
)
SELECT user_id, old_first, current_first,
    coalesce(n_shared, 0)::INT AS n_shared, coalesce(n_same_place, 0)::INT AS n_same_place
FROM (SELECT user_id, movie_id AS old_first FROM old_lists WHERE place = 1)
FULL JOIN (SELECT user_id, movie_id AS current_first FROM current_lists WHERE place = 1) USING (user_id)
LEFT JOIN kept USING (user_id)
