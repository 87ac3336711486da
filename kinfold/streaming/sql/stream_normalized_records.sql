SELECT DISTINCT * EXCLUDE (node, file_id, ingestion_ts, row_hash) FROM $keyed_records
