SELECT DISTINCT * FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> ''
