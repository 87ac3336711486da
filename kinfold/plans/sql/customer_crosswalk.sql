SELECT golden_id, source_system, source_record_id, is_current,
       created_ts AS first_seen_ts, created_ts AS last_seen_ts, created_ts, updated_ts
FROM $customer_identity
