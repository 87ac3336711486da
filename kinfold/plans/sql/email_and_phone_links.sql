-- Both directions of every link by email or phone, with the stronger rule.
SELECT unnest([left_node, right_node]) AS node, unnest([right_node, left_node]) AS neighbour, rule
FROM (
    SELECT left_node, right_node, min(match_rule) AS rule
    FROM $scored_nodes
    WHERE match_rule IN ('EMAIL_EXACT', 'PHONE_EXACT')
    GROUP BY ALL)
