-- uses: test_rows, current_lists, most_rated
WITH liked AS (
    SELECT DISTINCT user_id, movie_id FROM test_rows SEMI JOIN user_factors USING (user_id) WHERE rating >= 4
), found AS (
    SELECT 'personal' AS policy, user_id, place FROM liked LEFT JOIN current_lists USING (user_id, movie_id)
    UNION ALL SELECT 'popular', user_id, place FROM liked LEFT JOIN most_rated USING (movie_id)
), per_user AS (
    SELECT policy, user_id, count(*) AS n_liked, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM found GROUP BY policy, user_id
)
SELECT policy, count(user_id) AS n_users, avg(hits / 5) AS precision_at_5, avg(hits / n_liked) AS recall_at_5,
    avg(gain / list_sum(list_transform(range(least(n_liked, 5)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_5
FROM (VALUES ('personal'), ('popular')) policies(policy) LEFT JOIN per_user USING (policy) GROUP BY policy
