SELECT movie_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_raters,
    avg(rating) AS mean_rating, median(rating) AS median_rating,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM movies FULL JOIN ratings USING (movie_id) GROUP BY movie_id, title
