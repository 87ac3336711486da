WITH truth AS (
    SELECT DISTINCT ON (source_system, source_record_id)
           golden_id, source_system, source_record_id, is_current AS is_true
    FROM legacy_identity
    WHERE is_current AND golden_id || source_system || source_record_id IS NOT NULL
    ORDER BY updated_ts DESC, golden_id),
listed AS (
    SELECT golden_id, source_system, source_record_id,
           ifnull(max(is_current), false) AS was_current
    FROM legacy_crosswalk
    WHERE golden_id || source_system || source_record_id IS NOT NULL
    GROUP BY ALL)
SELECT golden_id, source_system, source_record_id, ifnull(is_true, false) AS is_current,
       CASE WHEN is_true AND was_current IS NULL THEN 'INSERTED'
            WHEN is_true AND NOT was_current THEN 'REOPENED'
            WHEN is_true IS NULL AND was_current THEN 'CLOSED'
            ELSE 'KEPT' END AS change_type
FROM truth FULL JOIN listed USING (golden_id, source_system, source_record_id)
