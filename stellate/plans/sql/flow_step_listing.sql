-- Every job's steps with connection, command and step template.
SELECT l.id_dag, l.id_task, s.name AS task_name, l.airflow_conn, s.cmd,
       t.template_src AS template_src_task, t.nk AS template_nk
FROM flow_link l
JOIN flow f ON f.id = l.id_dag
JOIN flow_step s ON s.id = l.id_task
JOIN flow_template t ON t.id = s.id_template
