-- uses: judged_lines
SELECT integers[1] AS movie_id, integers[2] AS imdb_id, integers[3] AS tmdb_id
FROM judged_lines WHERE feed = 'links' AND reason IS NULL
