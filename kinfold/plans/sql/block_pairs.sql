-- Every cross-source pair in every block of the relation "records".
WITH seats AS (SELECT DISTINCT * EXCLUDE (ingestion_ts) FROM $block_rows)
SELECT l.source_system AS left_source_system, l.source_record_id AS left_source_record_id,
       r.source_system AS right_source_system, r.source_record_id AS right_source_record_id,
       candidate_key, candidate_rule
FROM seats l JOIN seats r USING (candidate_rule, candidate_key)
WHERE r.source_system > l.source_system
