WITH records AS $keyed_records,
seats AS (
    SELECT * EXCLUDE (ingestion_ts), min(ingestion_ts) >= TIMESTAMP '2024-12-01' AS is_new
    FROM $block_rows
    GROUP BY ALL)
SELECT l.source_system AS left_source_system, l.source_record_id AS left_source_record_id,
       r.source_system AS right_source_system, r.source_record_id AS right_source_record_id,
       candidate_rule, candidate_key,
       if(l.is_new AND r.is_new, 'BOTH', if(l.is_new, 'LEFT', 'RIGHT')) AS new_side
FROM seats l JOIN seats r USING (candidate_rule, candidate_key)
WHERE r.source_system > l.source_system AND (l.is_new OR r.is_new)
