WITH records AS $current_records
SELECT md5(concat_ws('|', left_source_system, left_source_record_id,
                     right_source_system, right_source_record_id, 'v1')) AS suspect_id,
       left_source_system, left_source_record_id, right_source_system, right_source_record_id,
       match_score, match_rule, assigned_to
FROM $scored_pairs
LEFT JOIN $standing_reviews
  ON left_node = left_source_system || ':' || left_source_record_id
 AND right_node = right_source_system || ':' || right_source_record_id
WHERE match_status = 'SUSPECT' AND ifnull(decision, '') NOT IN ('APPROVE', 'REJECT')
