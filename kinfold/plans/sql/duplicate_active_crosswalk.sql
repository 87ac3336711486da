SELECT golden_id, source_system, source_record_id, count(*) FILTER (is_current) AS row_count
FROM legacy_crosswalk
GROUP BY ALL
HAVING row_count > 1
