-- uses: judged_lines
SELECT feed, count(line_id) AS n_lines,
    count(*) FILTER (reason = 'header') AS n_headers,
    count(*) FILTER (reason = 'trailing_comma') AS n_dropped,
    count(*) FILTER (reason = 'malformed') AS n_malformed,
    count(line_id) FILTER (reason IS NULL) AS n_rows,
    count(DISTINCT integers[if(feed IN ('movies', 'links'), 1, 2)]) FILTER (reason IS NULL) AS n_movies
FROM (VALUES ('ratings'), ('movies'), ('tags'), ('links')) feeds(feed) LEFT JOIN judged_lines USING (feed)
GROUP BY feed
