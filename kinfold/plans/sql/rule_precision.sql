SELECT left_source_system, right_source_system, match_rule, count(*) AS pair_count,
       count(*) FILTER (decision = 'APPROVE') AS approved,
       count(*) FILTER (decision = 'REJECT') AS rejected,
       approved / nullif(approved + rejected, 0) AS approval_rate
FROM (SELECT DISTINCT ON (left_node, right_node) * FROM $scored_nodes ORDER BY match_score DESC)
LEFT JOIN $standing_reviews USING (left_node, right_node)
GROUP BY left_source_system, right_source_system, match_rule
