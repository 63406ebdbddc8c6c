-- uses: delivered_lines
WITH cut AS (
    SELECT *, string_split(raw_line, ',') AS pieces,
        regexp_extract(
            raw_line,
            '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)(?:,|$)',
            ['id', 'title', 'genres']
        ) AS quoted
    FROM delivered_lines
), fields AS (
    SELECT *, CASE
        WHEN feed = 'movies' THEN list_transform(
            [quoted.id, quoted.title, quoted.genres],
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        )
        WHEN feed = 'tags' AND len(pieces) >= 3 THEN
            [pieces[1], pieces[2], replace(coalesce(array_to_string(pieces[3:-2], ''), ''), '"', ''), pieces[-1]]
        ELSE pieces
    END AS untrimmed
    FROM cut
), typed AS (
    SELECT *,
        list_transform(untrimmed, lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS texts,
        list_transform(texts, lambda f: if(f SIMILAR TO '[+-]?[0-9]+', try_cast(f AS BIGINT), NULL)) AS integers,
        if(texts[3] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(texts[3] AS DOUBLE), NULL) AS stars
    FROM fields
)
SELECT feed, line_id, file_name, raw_line, texts, integers, stars, CASE
    WHEN raw_line = header THEN 'header'
    WHEN ends_with(raw_line, ',') THEN 'trailing_comma'
    WHEN integers[1] IS NULL
        OR (feed <> 'movies' AND integers[2] IS NULL)
        OR (feed = 'links' AND integers[3] IS NULL)
        OR (feed = 'ratings' AND stars IS NULL)
        OR (feed IN ('ratings', 'tags') AND integers[4] IS NULL) THEN 'malformed'
END AS reason
FROM typed
