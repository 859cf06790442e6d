-- Dependencies by step name, anchored at each job's lowest-id link that
-- has a depth-0 row: only rows whose child the anchor reaches.
WITH nodes AS (
    SELECT l.id AS link_id, l.id_dag, s.name AS step
    FROM flow_link l JOIN flow f ON f.id = l.id_dag JOIN flow_step s ON s.id = l.id_task
), anchors AS (
    SELECT n.id_dag, min(n.link_id) AS anchor FROM nodes n
    WHERE EXISTS (SELECT 1 FROM step_edge z WHERE z.depth = 0 AND z.parent = n.link_id)
    GROUP BY n.id_dag
)
SELECT p.id_dag, e.parent AS parent_link, e.child AS child_link, p.step AS parent_step, c.step AS child_step
FROM step_edge e
JOIN nodes p ON p.link_id = e.parent
JOIN nodes c ON c.link_id = e.child
JOIN anchors a ON a.id_dag = p.id_dag
WHERE e.depth <> 0
  AND EXISTS (SELECT 1 FROM step_edge r WHERE r.parent = a.anchor AND r.child = e.child)
