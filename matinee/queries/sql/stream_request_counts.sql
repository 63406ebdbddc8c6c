-- uses: route_requests
SELECT floor(sent_second / 5)::BIGINT * 5 AS window_start, count(*) AS n_messages,
    count(*) FILTER (route = 'known') AS n_known, count(*) FILTER (route = 'new') AS n_new,
    count(*) FILTER (route = 'unreadable') AS n_unreadable
FROM requests JOIN route_requests USING (message_id) GROUP BY 1
