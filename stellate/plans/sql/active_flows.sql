-- Jobs with an active link, with their template and every schedule.
SELECT f.id AS id_dag, f.dag_id, f.dag_start_date, t.template_src AS template_src_dag, t.nk AS template_nk,
       s.name AS schedule_name, s.execute_at
FROM flow f
JOIN flow_template t ON t.id = f.id_template
JOIN flow_schedule s ON s.id_dag = f.id
WHERE EXISTS (SELECT 1 FROM flow_link l WHERE l.id_dag = f.id AND l.active)
