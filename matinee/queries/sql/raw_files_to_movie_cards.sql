-- uses: delivered_movies, load_ratings, load_tags
SELECT movie_id, title, genres, imdb_id, tmdb_id,
    coalesce(n_ratings, 0) AS n_ratings, mean_rating, coalesce(n_tags, 0) AS n_tags
FROM delivered_movies
LEFT JOIN (
    SELECT integers[1] AS movie_id, arg_max(integers[2], line_id) AS imdb_id, arg_max(integers[3], line_id) AS tmdb_id
    FROM judged_lines WHERE feed = 'links' AND reason IS NULL GROUP BY 1
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM load_ratings GROUP BY 1
) USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n_tags FROM load_tags GROUP BY 1) USING (movie_id)
