WITH cells AS (
    FROM (SELECT 'legacy_identity' AS table_name, * FROM legacy_identity
          UNION ALL BY NAME SELECT 'legacy_crosswalk' AS table_name, * FROM legacy_crosswalk
          UNION ALL BY NAME SELECT 'legacy_golden' AS table_name, * FROM legacy_golden)
    UNPIVOT INCLUDE NULLS (
        bad_value FOR column_name IN (golden_id, source_system, source_record_id))
    WHERE table_name <> 'legacy_golden' OR column_name = 'golden_id')
SELECT table_name, column_name,
       CASE WHEN bad_value IS NULL THEN 'not_null'
            WHEN table_name = 'legacy_golden' AND count(*) > 1 THEN 'unique'
            WHEN column_name = 'source_system' AND bad_value NOT IN ('CRM', 'ERP', 'STRIPE')
            THEN 'accepted_values' END AS check_name,
       bad_value, count(*) AS row_count
FROM cells
GROUP BY table_name, column_name, bad_value
HAVING check_name IS NOT NULL
