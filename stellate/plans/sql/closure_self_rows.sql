-- The closure with a depth-0 self row for every link of an existing job and
-- step; new rows get ids above the maximum in (parent, child) order.
WITH cand AS (
    SELECT l.id AS parent, l.id AS child FROM flow_link l
    JOIN flow f ON f.id = l.id_dag JOIN flow_step s ON s.id = l.id_task
), new AS (
    SELECT c.parent, c.child FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM step_edge e WHERE e.parent = c.parent AND e.child = c.child)
)
SELECT id, parent, child, depth FROM step_edge
UNION ALL
SELECT (SELECT max(id) FROM step_edge) + row_number() OVER (ORDER BY parent, child), parent, child, CAST(0 AS BIGINT)
FROM new
