-- uses: current_lists
SELECT m.movie_id, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
    count(place) / nullif((SELECT count(*) FROM user_factors), 0) AS list_share,
    (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS n_ratings
FROM movie_factors m LEFT JOIN current_lists USING (movie_id) GROUP BY m.movie_id
