-- uses: load_ratings, delivered_movies
WITH oldest AS (
    SELECT movie_id FROM load_ratings
    QUALIFY row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) <= count(*) OVER () * 6 // 10
), ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, movie_id, count(*) AS n_ratings
    FROM oldest GROUP BY movie_id
)
SELECT place, movie_id, title, n_ratings FROM ranked JOIN delivered_movies USING (movie_id) WHERE place <= 5
