-- uses: train_rows, train_links
WITH RECURSIVE half_steps(step, side, entity_id, factor) AS (
    SELECT DISTINCT 0, 'user', user_id, 1::DOUBLE FROM train_rows
    UNION ALL
    SELECT step + 1, l.side, l.entity_id, sum(rating * factor) / (sum(factor * factor) + 0.01::DOUBLE * count(*))
    FROM half_steps h JOIN train_links l ON l.from_side = h.side AND l.from_id = h.entity_id
    WHERE step < 20 GROUP BY step, l.side, l.entity_id
)
SELECT side, entity_id, factor FROM half_steps WHERE step >= 19
