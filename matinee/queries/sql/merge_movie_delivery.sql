-- uses: delivered_movies
SELECT movie_id,
    if(d.movie_id IS NULL, m.title, d.title) AS title,
    if(d.movie_id IS NULL, m.genres, d.genres) AS genres,
    CASE
        WHEN m.movie_id IS NULL THEN 'inserted'
        WHEN d.movie_id IS NULL OR (m.title = d.title AND m.genres = d.genres) THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM movies m FULL JOIN delivered_movies d USING (movie_id)
