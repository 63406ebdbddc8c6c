-- uses: old_lists, current_lists
SELECT *, 'current' AS model_name FROM current_lists
UNION ALL SELECT *, 'old' FROM old_lists ANTI JOIN current_lists USING (user_id, place)
