-- uses: train_rows, current_lists
SELECT * FROM current_lists SEMI JOIN train_rows USING (user_id)
