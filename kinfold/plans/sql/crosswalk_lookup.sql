WITH keys AS (
    SELECT golden_id, source_system, source_record_id, max(source_updated_ts) AS updated_ts
    FROM $entity_members
    GROUP BY ALL),
targets AS (
    SELECT golden_id, source_system AS target_system, count(*) AS size,
           first(source_record_id ORDER BY updated_ts DESC NULLS LAST, source_record_id) AS freshest
    FROM keys
    GROUP BY ALL)
SELECT source_system, source_record_id, target_system, golden_id,
       freshest AS target_record_id, ifnull(size, 0) AS target_count
FROM (SELECT *, unnest(['CRM', 'ERP', 'STRIPE']) AS target_system FROM keys)
LEFT JOIN targets USING (golden_id, target_system)
WHERE target_system <> source_system
