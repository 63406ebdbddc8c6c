-- uses: movie_genres
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, movie_id)::INT AS place,
    movie_id, title, count(*) AS n_ratings
FROM movie_genres JOIN ratings USING (movie_id) GROUP BY genre, movie_id, title QUALIFY place <= 5
