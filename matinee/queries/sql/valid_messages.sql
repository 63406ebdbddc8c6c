-- uses: requests
SELECT * FROM requests WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
