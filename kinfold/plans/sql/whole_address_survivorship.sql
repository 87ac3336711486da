SELECT golden_id, source_system, source_record_id, source_updated_ts,
       address_line_1, city, state, postal_code, country
FROM $entity_members
WHERE trim(address_line_1, ' ') <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY golden_id
    ORDER BY source_system, source_updated_ts DESC NULLS LAST, source_record_id,
             ingestion_ts DESC, row_hash DESC, file_id DESC)
