-- The suspect scores whose keys lie in different entities.
WITH keys AS (
    SELECT *, count(*) OVER (PARTITION BY golden_id) AS entity_size FROM $assigned_nodes)
SELECT match_id, match_score, match_rule,
       least(l.golden_id, r.golden_id) AS golden_id_a,
       greatest(l.golden_id, r.golden_id) AS golden_id_b,
       l.entity_size + r.entity_size AS merged_keys
FROM $scored_nodes JOIN keys l ON l.node = left_node JOIN keys r ON r.node = right_node
WHERE match_status = 'SUSPECT' AND l.golden_id <> r.golden_id
