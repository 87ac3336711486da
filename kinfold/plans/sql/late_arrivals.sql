SELECT source_system, source_record_id, file_id, ingestion_ts, source_updated_ts,
       max(source_updated_ts) OVER (
           PARTITION BY node ORDER BY ingestion_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
           AS newest_known_ts,
       ingestion_ts > min(ingestion_ts) OVER (PARTITION BY node, row_hash) AS is_resend
FROM $keyed_records
WHERE source_updated_ts IS NOT NULL
QUALIFY newest_known_ts > source_updated_ts
