-- uses: judged_lines
SELECT feed, file_name, count(*) AS n_lines,
    count(*) FILTER (reason = 'malformed') AS n_malformed,
    min(line_id) FILTER (reason = 'malformed') AS first_bad_line_id,
    n_malformed = 0 AS accepted,
    if(accepted, count(*) FILTER (reason IS NULL), 0) AS n_published
FROM judged_lines GROUP BY feed, file_name
