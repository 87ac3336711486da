WITH repaired AS $repaired_records,
stored AS $golden_value_history,
restated AS (
    WITH golden_by_run AS (
        (WITH cutoff AS (SELECT TIMESTAMP '2024-04-01') FROM $repaired_golden)
        UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2024-07-01') FROM $repaired_golden)
        UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2024-10-01') FROM $repaired_golden)
        UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2025-01-01') FROM $repaired_golden))
    FROM $value_versions)
SELECT 'INSERT' AS change_type, * FROM restated ANTI JOIN stored USING (golden_id, valid_from)
UNION ALL
SELECT 'DELETE', * FROM stored ANTI JOIN restated USING (golden_id, valid_from)
UNION ALL
SELECT 'UPDATE', *
FROM (FROM restated EXCEPT FROM stored) SEMI JOIN stored USING (golden_id, valid_from)
