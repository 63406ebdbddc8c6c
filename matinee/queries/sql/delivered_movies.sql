-- uses: judged_lines
SELECT integers[1] AS movie_id, arg_max(texts[2], line_id) AS title, arg_max(texts[3], line_id) AS genres
FROM judged_lines WHERE feed = 'movies' AND reason IS NULL GROUP BY 1
