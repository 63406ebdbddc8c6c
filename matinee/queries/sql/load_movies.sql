-- uses: judged_lines
SELECT integers[1] AS movie_id, texts[2] AS title, texts[3] AS genres
FROM judged_lines WHERE feed = 'movies' AND reason IS NULL
