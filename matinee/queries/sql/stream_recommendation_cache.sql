-- uses: requests, current_lists
SELECT * FROM current_lists JOIN (
    SELECT user_id, count(*) AS n_requests, last(message_id ORDER BY sent_at, message_id) AS last_message_id
    FROM requests GROUP BY user_id
) USING (user_id)
