WITH cutoff AS (SELECT TIMESTAMP '2024-10-01'),
flows AS (
    SELECT old_golden_id, golden_id AS new_golden_id, count(*) AS key_count
    FROM $assigned_nodes
    LEFT JOIN (SELECT DISTINCT node, golden_id AS old_golden_id FROM $run_members) USING (node)
    GROUP BY ALL)
SELECT old_golden_id, new_golden_id,
       CASE WHEN old_golden_id IS NULL THEN 'NEW'
            WHEN count(*) OVER (PARTITION BY old_golden_id) > 1 THEN 'SPLIT'
            WHEN count(old_golden_id) OVER (PARTITION BY new_golden_id) > 1 THEN 'MERGED'
            WHEN old_golden_id = new_golden_id THEN 'KEPT'
            ELSE 'RENAMED' END AS transition,
       key_count
FROM flows
QUALIFY old_golden_id IS NOT NULL OR count(old_golden_id) OVER (PARTITION BY new_golden_id) = 0
