SELECT source_system, source_record_id, count(DISTINCT golden_id) AS golden_id_count,
       string_agg(DISTINCT golden_id, ',' ORDER BY golden_id) AS golden_ids
FROM legacy_identity
WHERE is_current
GROUP BY ALL
HAVING golden_id_count > 1
