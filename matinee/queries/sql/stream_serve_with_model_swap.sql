-- uses: requests, old_lists, current_lists
WITH asked AS (
    SELECT message_id, user_id,
        if(row_number() OVER (ORDER BY message_id) <= count(*) OVER () // 2, 'old', 'current') AS model_name
    FROM requests
), lists AS (
    SELECT *, 'old' AS model_name FROM old_lists UNION ALL SELECT *, 'current' FROM current_lists
)
SELECT message_id, place, user_id, model_name, movie_id, score FROM asked JOIN lists USING (user_id, model_name)
