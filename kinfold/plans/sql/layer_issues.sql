-- The reconciliation issues between the staged rows and the relations "ids", "walk" and "gold".
WITH staged AS $stage_customers
SELECT issue_type, source_system, source_record_id, golden_id, TIMESTAMP '2025-01-01' AS checked_ts
FROM (
    SELECT 'ORPHAN_CROSSWALK' AS issue_type, * FROM walk ANTI JOIN gold USING (golden_id)
    UNION ALL BY NAME
    SELECT 'ORPHAN_GOLDEN' AS issue_type, golden_id FROM gold ANTI JOIN walk USING (golden_id)
    UNION ALL BY NAME
    SELECT 'ORPHAN_SOURCE' AS issue_type, source_system, source_record_id
    FROM staged LEFT JOIN ids USING (source_system, source_record_id)
    WHERE golden_id IS NULL
    UNION ALL BY NAME
    SELECT DISTINCT 'DUPLICATE_SOURCE_ID' AS issue_type, source_system, source_record_id
    FROM staged
    QUALIFY count(*) OVER (PARTITION BY source_system, source_record_id) > 1
    UNION ALL BY NAME
    SELECT DISTINCT 'MULTIPLE_GOLDEN_IDS' AS issue_type, source_system, source_record_id
    FROM ids
    WHERE ifnull(is_current, true)
    QUALIFY golden_id > min(golden_id) OVER (PARTITION BY source_system, source_record_id))
