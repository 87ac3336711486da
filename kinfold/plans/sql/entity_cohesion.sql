WITH keys AS $assigned_nodes,
inside AS (
    SELECT l.entity_key, count(DISTINCT match_id) AS links
    FROM $scored_nodes JOIN keys l ON l.node = left_node JOIN keys r ON r.node = right_node
    WHERE match_status = 'AUTO_MATCH' AND l.entity_key = r.entity_key
    GROUP BY ALL),
possible AS (
    SELECT entity_key, count(*) AS pairs
    FROM keys l JOIN keys r USING (entity_key)
    WHERE r.source_system > l.source_system
    GROUP BY ALL)
SELECT entity_key, golden_id, count(*) AS key_count, ifnull(links, 0) AS link_count,
       ifnull(links, 0) / pairs AS density, count(DISTINCT nullif(name_norm, '')) AS name_count,
       count(DISTINCT date_of_birth) AS birth_date_count
FROM keys
JOIN $current_records USING (source_system, source_record_id)
LEFT JOIN inside USING (entity_key)
LEFT JOIN possible USING (entity_key)
GROUP BY ALL
HAVING key_count > 1
