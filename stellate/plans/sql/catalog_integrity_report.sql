-- Broken references of the job catalog, one row per finding.
SELECT DISTINCT * FROM (
    SELECT 'link_no_flow' AS kind, 'flow_link' AS source_table, l.id AS row_id FROM flow_link l
    WHERE l.id_dag IS NULL OR NOT EXISTS (SELECT 1 FROM flow f WHERE f.id = l.id_dag)
    UNION ALL
    SELECT 'link_no_step', 'flow_link', l.id FROM flow_link l
    WHERE l.id_task IS NULL OR NOT EXISTS (SELECT 1 FROM flow_step s WHERE s.id = l.id_task)
    UNION ALL
    SELECT 'schedule_no_flow', 'flow_schedule', s.id FROM flow_schedule s
    WHERE s.id_dag IS NULL OR NOT EXISTS (SELECT 1 FROM flow f WHERE f.id = s.id_dag)
    UNION ALL
    SELECT 'template_unresolved', 'flow', f.id FROM flow f
    WHERE f.id_template IS NULL OR NOT EXISTS (SELECT 1 FROM flow_template t WHERE t.id = f.id_template)
    UNION ALL
    SELECT 'template_unresolved', 'flow_step', s.id FROM flow_step s
    WHERE s.id_template IS NULL OR NOT EXISTS (SELECT 1 FROM flow_template t WHERE t.id = s.id_template)
    UNION ALL
    SELECT 'edge_no_link', 'step_edge', e.id FROM step_edge e
    WHERE NOT EXISTS (SELECT 1 FROM flow_link l WHERE l.id = e.parent)
       OR NOT EXISTS (SELECT 1 FROM flow_link l WHERE l.id = e.child)
    UNION ALL
    SELECT 'edge_cross_flow', 'step_edge', e.id FROM step_edge e
    JOIN flow_link p ON p.id = e.parent JOIN flow_link c ON c.id = e.child
    WHERE p.id_dag <> c.id_dag
    UNION ALL
    SELECT 'missing_self_row', 'flow_link', l.id FROM flow_link l
    WHERE NOT EXISTS (SELECT 1 FROM step_edge e WHERE e.parent = l.id AND e.child = l.id AND e.depth = 0)
)
