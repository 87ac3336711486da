SELECT match_id,
       left_source_system AS source_record_id_a_system, left_source_record_id AS source_record_id_a,
       right_source_system AS source_record_id_b_system,
       right_source_record_id AS source_record_id_b,
       match_score, match_status, match_rule, match_rule_version, match_explanation,
       TIMESTAMP '2025-01-01' AS decision_ts, 'v1' AS decision_engine_version
FROM $scored_nodes
