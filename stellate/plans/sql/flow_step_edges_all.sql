-- Every non-self dependency between two existing links, by step name.
WITH nodes AS (
    SELECT l.id AS link_id, l.id_dag, s.name AS step
    FROM flow_link l JOIN flow f ON f.id = l.id_dag JOIN flow_step s ON s.id = l.id_task
)
SELECT p.id_dag, e.parent AS parent_link, e.child AS child_link, p.step AS parent_step, c.step AS child_step, e.depth
FROM step_edge e JOIN nodes p ON p.link_id = e.parent JOIN nodes c ON c.link_id = e.child
WHERE e.depth <> 0
