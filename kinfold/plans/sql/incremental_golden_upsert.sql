WITH cutoff AS (SELECT TIMESTAMP '2024-12-01'),
earlier AS (WITH members AS $run_members FROM $golden_values),
later AS (WITH members AS $entity_members FROM $golden_values)
SELECT if(golden_id IN (SELECT golden_id FROM earlier), 'UPDATE', 'INSERT') AS change_type, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT 'DELETE', * FROM earlier ANTI JOIN later USING (golden_id)
