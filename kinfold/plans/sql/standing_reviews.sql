-- The latest review of each unordered pair of nodes.
SELECT *, nodes[1] AS left_node, nodes[2] AS right_node
FROM (
    SELECT *, list_sort([system_a || ':' || record_id_a, system_b || ':' || record_id_b]) AS nodes
    FROM suspect_reviews)
QUALIFY 1 = row_number() OVER (PARTITION BY nodes ORDER BY decided_ts DESC, review_id DESC)
