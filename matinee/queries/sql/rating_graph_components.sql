-- uses: train_links
WITH RECURSIVE labels(side, entity_id, component_id) USING KEY (side, entity_id) AS (
    SELECT side, entity_id, min(if(side = 'user', entity_id, from_id)) FROM train_links GROUP BY side, entity_id
    UNION ALL
    SELECT l.side, l.entity_id, min(changed.component_id)
    FROM labels changed
    JOIN train_links l ON l.from_side = changed.side AND l.from_id = changed.entity_id
    JOIN recurring.labels so_far ON so_far.side = l.side AND so_far.entity_id = l.entity_id
    WHERE changed.component_id < so_far.component_id GROUP BY l.side, l.entity_id
)
SELECT side, entity_id, component_id,
    count(*) FILTER (side = 'user') OVER (PARTITION BY component_id) AS n_users,
    count(*) FILTER (side = 'movie') OVER (PARTITION BY component_id) AS n_movies
FROM labels
