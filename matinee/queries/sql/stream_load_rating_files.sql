-- uses: load_ratings
SELECT * FROM load_ratings
