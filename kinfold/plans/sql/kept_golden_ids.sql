-- What stable_golden_ids returns, except for the golden_id, which is free where none is kept.
WITH keys AS (
    SELECT source_system, source_record_id, entity_key, min(ingestion_ts) AS loaded_ts
    FROM $entity_members
    GROUP BY ALL),
old AS (
    SELECT *, min(created_ts) OVER (PARTITION BY golden_id) AS born_ts
    FROM legacy_identity
    WHERE is_current AND golden_id IS NOT NULL),
offers AS (
    SELECT DISTINCT ON (golden_id) golden_id, born_ts, entity_key
    FROM old JOIN keys USING (source_system, source_record_id)
    GROUP BY golden_id, born_ts, entity_key
    ORDER BY count(DISTINCT (source_system, source_record_id)) DESC, entity_key),
kept AS (
    SELECT entity_key, first(golden_id ORDER BY born_ts, golden_id) AS kept_id
    FROM offers
    GROUP BY ALL)
SELECT source_system, source_record_id, entity_key, kept_id,
       coalesce(min(old.first_seen_ts), min(loaded_ts)) AS first_seen_ts
FROM keys LEFT JOIN kept USING (entity_key) LEFT JOIN old USING (source_system, source_record_id)
GROUP BY ALL
