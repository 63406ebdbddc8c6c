-- uses: requests, train_rows
SELECT message_id, user_id, CASE
    WHEN user_id IS NULL THEN 'unreadable'
    WHEN user_id IN (SELECT user_id FROM train_rows) THEN 'known'
    ELSE 'new'
END AS route
FROM requests
