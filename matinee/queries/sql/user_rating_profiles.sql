-- uses: movie_genres
WITH rated AS (
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
        avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
    FROM ratings GROUP BY user_id
), favourite AS (
    SELECT user_id, genre AS top_genre FROM ratings JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_movies, 0) AS n_movies,
    coalesce(n_tags, 0) AS n_tags, mean_rating, last_rated_at, top_genre
FROM rated LEFT JOIN favourite USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS n_tags FROM tags GROUP BY user_id) USING (user_id)
