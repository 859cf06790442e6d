-- Per schedulable job: schedule, sorted step names and sorted anchored edges.
WITH active AS (
    SELECT f.id AS id_dag, f.dag_id, s.name AS schedule_name, s.execute_at
    FROM flow f
    JOIN flow_template t ON t.id = f.id_template
    JOIN flow_schedule s ON s.id_dag = f.id
    WHERE EXISTS (SELECT 1 FROM flow_link l WHERE l.id_dag = f.id AND l.active)
), steps AS (
    SELECT l.id_dag, list_sort(list(s.name)) AS steps
    FROM flow_link l
    JOIN flow f ON f.id = l.id_dag
    JOIN flow_step s ON s.id = l.id_task
    JOIN flow_template t ON t.id = s.id_template
    GROUP BY l.id_dag
), nodes AS (
    SELECT l.id AS link_id, l.id_dag, s.name AS step
    FROM flow_link l JOIN flow f ON f.id = l.id_dag JOIN flow_step s ON s.id = l.id_task
), anchors AS (
    SELECT n.id_dag, min(n.link_id) AS anchor FROM nodes n
    WHERE EXISTS (SELECT 1 FROM step_edge z WHERE z.depth = 0 AND z.parent = n.link_id)
    GROUP BY n.id_dag
), edges AS (
    SELECT p.id_dag, list_sort(list(p.step || '>>' || c.step)) AS edges
    FROM step_edge e
    JOIN nodes p ON p.link_id = e.parent
    JOIN nodes c ON c.link_id = e.child
    JOIN anchors a ON a.id_dag = p.id_dag
    WHERE e.depth <> 0
      AND EXISTS (SELECT 1 FROM step_edge r WHERE r.parent = a.anchor AND r.child = e.child)
    GROUP BY p.id_dag
)
SELECT a.id_dag, a.dag_id, a.schedule_name, a.execute_at,
       coalesce(s.steps, CAST([] AS VARCHAR[])) AS steps, coalesce(e.edges, CAST([] AS VARCHAR[])) AS edges
FROM active a LEFT JOIN steps s USING (id_dag) LEFT JOIN edges e USING (id_dag)
