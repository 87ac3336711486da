-- The records that have an id, once failed files are replayed and pending ones loaded.
FROM $repaired_records
UNION ALL BY NAME
SELECT *, source_system || ':' || source_record_id AS node FROM $loaded_rows WHERE node IS NOT NULL
