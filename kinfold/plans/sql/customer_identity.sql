SELECT golden_id, source_system, source_record_id, 'ACTIVE' AS identity_status,
       source_updated_ts AS first_seen_ts, first_seen_ts AS last_seen_ts, true AS is_current,
       TIMESTAMP '2025-01-01' AS created_ts, created_ts AS updated_ts
FROM $entity_members
