-- Schedules after upserting three rows by name: a new schedule for the
-- lowest-id job, one naming no job (ignored) and a move of the lowest-id
-- schedule to the second job.
WITH jobs AS (SELECT dag_id, row_number() OVER (ORDER BY id) AS r FROM flow),
params AS (
    SELECT 'nightly_load' AS name, (SELECT dag_id FROM jobs WHERE r = 1) AS dag_id, '59 23 * * *' AS execute_at
    UNION ALL SELECT 'no_such_job_daily', 'no_such_job', '0 1 * * *'
    UNION ALL SELECT (SELECT name FROM flow_schedule ORDER BY id LIMIT 1), (SELECT dag_id FROM jobs WHERE r = 2), '15 2 * * *'
), cand AS (
    SELECT p.name, f.id AS id_dag, p.execute_at FROM params p
    JOIN (SELECT dag_id, min(id) AS id FROM flow GROUP BY dag_id HAVING count(*) = 1) f ON f.dag_id = p.dag_id
)
SELECT s.id, s.name, coalesce(c.id_dag, s.id_dag) AS id_dag, s.active,
       CASE WHEN c.name IS NULL THEN s.execute_at ELSE c.execute_at END AS execute_at
FROM flow_schedule s LEFT JOIN cand c ON c.name = s.name
UNION ALL
SELECT (SELECT max(id) FROM flow_schedule) + row_number() OVER (ORDER BY c.name), c.name, c.id_dag, true, c.execute_at
FROM cand c WHERE NOT EXISTS (SELECT 1 FROM flow_schedule s WHERE s.name = c.name)
