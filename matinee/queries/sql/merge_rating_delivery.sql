-- uses: load_ratings
SELECT user_id, movie_id, rating, rated_at, CASE
    WHEN bool_and(delivered) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
    WHEN delivered THEN 'updated'
    ELSE 'kept'
END AS outcome
FROM (SELECT *, false AS delivered FROM ratings UNION ALL BY NAME SELECT *, true AS delivered FROM load_ratings)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, delivered DESC, rating DESC) = 1
