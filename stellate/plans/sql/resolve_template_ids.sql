-- Every job's template id set to the id of the lowest-id job template.
SELECT f.id, f.dag_id,
       (SELECT t.id FROM flow_template t
        WHERE t.nk = (SELECT nk FROM flow_template WHERE type = 'dag' ORDER BY id LIMIT 1)) AS id_template
FROM flow f
