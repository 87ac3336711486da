WITH records AS $keyed_records
SELECT left_source_system, left_source_record_id, right_source_system, right_source_record_id,
       string_agg(DISTINCT candidate_rule, ',' ORDER BY candidate_rule) AS candidate_rules
FROM $block_pairs JOIN $block_size_profile USING (candidate_rule, candidate_key)
WHERE crm_keys + erp_keys + stripe_keys <= 20
GROUP BY ALL
