-- Link rows completed with the declared defaults of their omitted columns.
SELECT id, id_dag, id_task, nk, airflow_conn, config, true AS active,
       TIMESTAMPTZ '2010-12-31 23:59:00+00' AS created_at, 'admin' AS created_by,
       CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS VARCHAR) AS changed_by
FROM flow_link
