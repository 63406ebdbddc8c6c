WITH cut AS (
    SELECT *, list_transform(
        string_split(msg_value, '|'), lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS f
    FROM request_messages
)
SELECT message_id, sent_at, floor(epoch(sent_at))::BIGINT AS sent_second,
    if(f[1] SIMILAR TO '[+-]?[0-9]+', try_cast(f[1] AS BIGINT), NULL) AS user_id,
    if(f[2] SIMILAR TO '[+-]?[0-9]+', try_cast(f[2] AS BIGINT), NULL) AS movie_id,
    if(f[3] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(f[3] AS DOUBLE), NULL) AS rating
FROM cut
