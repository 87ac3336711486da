WITH old AS (
    SELECT DISTINCT golden_id, source_system, source_record_id
    FROM legacy_identity
    WHERE is_current AND golden_id IS NOT NULL)
SELECT golden_id AS old_golden_id, kept_id AS new_golden_id,
       if(kept_id IS NULL, 'GONE', if(kept_id = golden_id, 'KEPT', 'MERGED')) AS fate,
       (sum(count(*)) OVER (PARTITION BY golden_id))::BIGINT AS old_keys,
       count(entity_key) AS forwarded_keys
FROM old LEFT JOIN $kept_golden_ids USING (source_system, source_record_id)
GROUP BY golden_id, entity_key, kept_id
QUALIFY 1 = row_number() OVER (PARTITION BY golden_id ORDER BY count(entity_key) DESC, entity_key)
