-- uses: requests, valid_messages, serve_recommendation_stream
WITH offers AS (
    SELECT served.*, sent_at FROM serve_recommendation_stream served JOIN requests USING (message_id)
), judged AS (
    SELECT route, place, offers.user_id, first(rating ORDER BY rated.sent_at, rated.message_id) AS rating
    FROM offers LEFT JOIN valid_messages rated
        ON rated.user_id = offers.user_id AND rated.movie_id = offers.movie_id
        AND rated.sent_at > offers.sent_at AND rated.sent_at <= offers.sent_at + INTERVAL 1 HOUR
    GROUP BY offers.message_id, route, place, offers.user_id
)
SELECT route, place, count(*) AS n_offers, count(rating) AS n_taken,
    count(DISTINCT user_id) FILTER (rating IS NOT NULL) AS n_takers, avg(rating) AS mean_rating
FROM judged GROUP BY route, place
