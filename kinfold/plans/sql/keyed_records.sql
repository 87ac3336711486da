-- The records that have an id, with their node in the match graph.
SELECT *, source_system || ':' || source_record_id AS node
FROM $normalize_customers
WHERE node IS NOT NULL
