-- uses: sort_ratings_by_time
SELECT * FROM sort_ratings_by_time WHERE pos_desc <= (pos_asc + pos_desc - 1) * 4 // 10
