-- uses: valid_messages
SELECT * FROM (
    SELECT user_id, movie_id, rating, sent_second AS rated_at, message_id FROM valid_messages
    UNION ALL SELECT user_id, movie_id, rating, rated_at, NULL FROM ratings
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, message_id DESC NULLS LAST, rating DESC
) = 1
