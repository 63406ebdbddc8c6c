-- uses: train_rows
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, movie_id, count(*) AS n_ratings
FROM train_rows GROUP BY movie_id QUALIFY place <= 5
