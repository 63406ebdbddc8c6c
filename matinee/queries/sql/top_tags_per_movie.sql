SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag)::INT AS place, tag, n_users
FROM (SELECT movie_id, trim(lower(tag), ' ') AS tag, count(DISTINCT user_id) AS n_users FROM tags GROUP BY 1, 2)
WHERE tag <> '' QUALIFY place <= 5
