-- uses: judged_lines
SELECT integers[1] AS user_id, integers[2] AS movie_id, texts[3] AS tag, integers[4] AS tagged_at
FROM judged_lines WHERE feed = 'tags' AND reason IS NULL
