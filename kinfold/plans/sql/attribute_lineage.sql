SELECT golden_id, attribute_name, attribute_value, md5(attribute_value) AS attribute_hash,
       source_system, source_record_id, source_updated_ts, source_priority,
       'SOURCE_PRIORITY_THEN_RECENCY' AS survivorship_rule, 'v1' AS survivorship_rule_version,
       place = 1 AS is_survivor, true AS is_current,
       TIMESTAMP '2025-01-01' AS created_ts, created_ts AS updated_ts
FROM $competing_values
