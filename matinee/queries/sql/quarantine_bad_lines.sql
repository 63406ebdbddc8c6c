-- uses: judged_lines
SELECT feed, file_name, raw_line, reason FROM judged_lines WHERE reason IS NOT NULL
