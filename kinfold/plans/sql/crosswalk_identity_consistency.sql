SELECT missing_from, golden_id, source_system, source_record_id
FROM (SELECT 'IDENTITY' AS missing_from, * FROM legacy_crosswalk
      UNION ALL BY NAME SELECT 'CROSSWALK' AS missing_from, * FROM legacy_identity)
WHERE is_current
QUALIFY golden_id || source_system || source_record_id IS NULL
     OR 1 = count(DISTINCT missing_from)
            OVER (PARTITION BY golden_id, source_system, source_record_id)
