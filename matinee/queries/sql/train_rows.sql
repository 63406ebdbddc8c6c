-- uses: sort_ratings_by_time
SELECT * FROM sort_ratings_by_time WHERE pos_asc <= (pos_asc + pos_desc - 1) * 6 // 10
