-- uses: load_ratings, load_movies, load_tags, load_links, raw_files_to_popular_movies
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS position, count(*) OVER () AS n
    FROM load_ratings
), contents AS (
    SELECT unnest(['ratings', 'ratings_oldest_first', 'ratings_newest_first']) AS table_name, movie_id, user_id, rating
    FROM load_ratings
    UNION ALL SELECT 'training', movie_id, user_id, rating FROM ordered WHERE position <= n * 6 // 10
    UNION ALL SELECT 'test', movie_id, user_id, rating FROM ordered WHERE position > n - n * 4 // 10
    UNION ALL SELECT 'tags', movie_id, user_id, NULL FROM load_tags
    UNION ALL SELECT 'movies', movie_id, NULL, NULL FROM load_movies
    UNION ALL SELECT 'links', movie_id, NULL, NULL FROM load_links
    UNION ALL SELECT 'default_list', movie_id, NULL, NULL FROM raw_files_to_popular_movies
)
SELECT table_name, count(movie_id) AS n_rows, count(DISTINCT movie_id) AS n_movies, max(movie_id) AS largest_movie_id,
    if(table_name IN ('movies', 'links', 'default_list'), NULL, count(DISTINCT user_id)) AS n_users,
    avg(rating) AS mean_rating
FROM unnest([
    'ratings', 'movies', 'tags', 'links', 'ratings_oldest_first', 'ratings_newest_first', 'training', 'test',
    'default_list'
]) AS published(table_name) LEFT JOIN contents USING (table_name)
GROUP BY table_name
