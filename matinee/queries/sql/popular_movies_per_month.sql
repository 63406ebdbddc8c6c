WITH lists AS (
    SELECT first_day, movie_id, count(*) AS n_ratings,
        row_number() OVER (PARTITION BY first_day ORDER BY count(*) DESC, movie_id)::INT AS place
    FROM (SELECT date_trunc('month', make_timestamp(rated_at * 1000000)) AS first_day, movie_id FROM ratings)
    GROUP BY first_day, movie_id QUALIFY place <= 5
)
SELECT strftime(l.first_day, '%Y-%m') AS rated_month, l.place, l.movie_id, title, l.n_ratings,
    earlier.place AS previous_place
FROM lists l LEFT JOIN movies m ON m.movie_id = l.movie_id
LEFT JOIN lists earlier ON earlier.movie_id = l.movie_id AND earlier.first_day + INTERVAL 1 MONTH = l.first_day
