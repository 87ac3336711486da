SELECT * EXCLUDE (node)
FROM $keyed_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY node
    ORDER BY source_updated_ts DESC NULLS LAST, ingestion_ts DESC, row_hash DESC, file_id DESC)
