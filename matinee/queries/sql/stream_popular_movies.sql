-- uses: valid_messages
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, movie_id,
        count(*) AS n_ratings, count(message_id) AS n_streamed
    FROM (SELECT movie_id, message_id FROM valid_messages UNION ALL SELECT movie_id, NULL FROM ratings)
    GROUP BY movie_id
)
SELECT place, movie_id, title, n_ratings, n_streamed FROM ranked JOIN movies USING (movie_id) WHERE place <= 5
