SELECT 'ratings' AS feed, 'userId,movieId,rating,timestamp' AS header, * FROM rating_lines
UNION ALL SELECT 'movies', 'movieId,title,genres', * FROM movie_lines
UNION ALL SELECT 'tags', 'userId,movieId,tag,timestamp', * FROM tag_lines
UNION ALL SELECT 'links', 'movieId,imdbId,tmdbId', * FROM link_lines
