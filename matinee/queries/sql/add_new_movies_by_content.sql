-- uses: merge_movie_delivery, load_tags
WITH terms AS (
    SELECT DISTINCT * FROM (
        SELECT movie_id, 'genre' AS kind, unnest(string_split(genres, '|')) AS term FROM merge_movie_delivery
        UNION ALL SELECT movie_id, 'tag', trim(lower(tag), ' ') FROM tags
        UNION ALL SELECT movie_id, 'tag', trim(lower(tag), ' ') FROM load_tags
    )
    WHERE term <> '' AND movie_id IN (SELECT movie_id FROM merge_movie_delivery)
), weighted AS (
    SELECT *, ln((SELECT count(*) FROM merge_movie_delivery) / count(*) OVER (PARTITION BY kind, term)) AS weight
    FROM terms
), scaled AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS unit,
        movie_id IN (SELECT movie_id FROM movie_factors) AS is_known
    FROM weighted WHERE weight > 0
), neighbours AS (
    SELECT added.movie_id, known.movie_id AS neighbour_id, sum(added.unit * known.unit) AS similarity,
        row_number() OVER (PARTITION BY added.movie_id ORDER BY round(similarity, 9) DESC, known.movie_id) AS place
    FROM scaled added JOIN scaled known USING (kind, term)
    WHERE known.is_known AND NOT added.is_known
    GROUP BY added.movie_id, known.movie_id QUALIFY place <= 5
), entries AS (
    SELECT movie_id AS neighbour_id, generate_subscripts(features, 1)::INT - 1 AS dim, unnest(features) AS factor
    FROM movie_factors
)
SELECT movie_id, dim, sum(factor * similarity) / sum(similarity) AS factor, arg_min(neighbour_id, place) AS nearest_id
FROM neighbours JOIN entries USING (neighbour_id) GROUP BY movie_id, dim
