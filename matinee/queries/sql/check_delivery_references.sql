-- uses: load_ratings, load_movies, load_tags, load_links
SELECT check_name, entity_id, count(*) AS n_rows FROM (
    SELECT 'rating_without_movie', movie_id FROM load_ratings ANTI JOIN load_movies USING (movie_id)
    UNION ALL SELECT 'tag_without_movie', movie_id FROM load_tags ANTI JOIN load_movies USING (movie_id)
    UNION ALL SELECT 'link_without_movie', movie_id FROM load_links ANTI JOIN load_movies USING (movie_id)
    UNION ALL SELECT 'movie_without_link', movie_id FROM load_movies ANTI JOIN load_links USING (movie_id)
    UNION ALL SELECT 'movie_unused', movie_id FROM load_movies
        WHERE movie_id NOT IN (SELECT movie_id FROM load_ratings UNION SELECT movie_id FROM load_tags)
    UNION ALL SELECT 'tagger_without_rating', user_id FROM load_tags ANTI JOIN load_ratings USING (user_id)
) findings(check_name, entity_id)
GROUP BY ALL
