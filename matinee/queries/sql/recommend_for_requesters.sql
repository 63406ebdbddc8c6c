-- uses: requests, current_lists
SELECT user_id, place, movie_id, score, title FROM current_lists LEFT JOIN movies USING (movie_id)
WHERE user_id IN (SELECT user_id FROM requests)
