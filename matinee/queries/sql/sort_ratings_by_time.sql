SELECT pos_asc, count(*) OVER () + 1 - pos_asc AS pos_desc, user_id, movie_id, rating, rated_at
FROM (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS pos_asc FROM ratings)
