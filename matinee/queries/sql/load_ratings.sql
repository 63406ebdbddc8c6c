-- uses: judged_lines
SELECT integers[1] AS user_id, integers[2] AS movie_id, stars AS rating, integers[4] AS rated_at
FROM judged_lines WHERE feed = 'ratings' AND reason IS NULL
