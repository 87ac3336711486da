-- The records that have an id, once failed files are replayed as of the time they were received.
WITH replayed AS (
    SELECT file_id, source_system, received_ts AS ingestion_ts
    FROM file_manifest SEMI JOIN landing_lines USING (file_id)
    WHERE load_status = 'FAILED' AND source_system IN ('CRM', 'ERP', 'STRIPE'))
SELECT *, source_system || ':' || source_record_id AS node
FROM (FROM $stage_customers ANTI JOIN replayed USING (file_id, source_system)
      UNION ALL BY NAME
      FROM $landed_rows JOIN replayed USING (file_id, source_system))
WHERE node IS NOT NULL
