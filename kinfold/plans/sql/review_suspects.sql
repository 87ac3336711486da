SELECT match_id AS suspect_id, left_source_system, left_source_record_id,
       right_source_system, right_source_record_id, match_score, match_rule,
       CASE decision WHEN 'APPROVE' THEN 'APPROVED' WHEN 'REJECT' THEN 'REJECTED' ELSE 'OPEN' END
           AS status,
       assigned_to, decision, decision_reason, decided_ts
FROM (
    SELECT DISTINCT ON (left_node, right_node) *
    FROM $scored_nodes
    WHERE match_status = 'SUSPECT'
    ORDER BY match_score DESC)
LEFT JOIN $standing_reviews USING (left_node, right_node)
