-- uses: valid_messages
SELECT message_id, rating IS NOT NULL AS is_valid, user_id, movie_id, rating
FROM request_messages LEFT JOIN valid_messages USING (message_id)
