-- uses: most_rated
SELECT place, movie_id, title, n_ratings FROM most_rated JOIN movies USING (movie_id)
