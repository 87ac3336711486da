-- The match scores with both keys as nodes, and the pair's id.
SELECT *,
       left_source_system || ':' || left_source_record_id AS left_node,
       right_source_system || ':' || right_source_record_id AS right_node,
       md5(concat_ws('|', left_source_system, left_source_record_id,
                     right_source_system, right_source_record_id, 'v1')) AS match_id
FROM $match_scores
