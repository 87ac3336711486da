-- Removes each link in turn and walks from its left end. Links to a leaf needn't be tried.
WITH RECURSIVE links AS $email_and_phone_links,
inner_nodes AS (SELECT node FROM links GROUP BY node HAVING count(*) > 1),
walk (left_node, right_node, match_rule, node) AS (
    SELECT node, neighbour, rule, node
    FROM links
    WHERE node < neighbour AND node IN (FROM inner_nodes) AND neighbour IN (FROM inner_nodes)
    UNION
    SELECT left_node, right_node, match_rule, neighbour
    FROM walk JOIN links USING (node)
    WHERE (node, neighbour) <> (left_node, right_node))
SELECT left_node, right_node, entity_key, match_rule,
       count(*) AS left_keys, entity_size - count(*) AS right_keys
FROM walk JOIN $connected_entities ON left_node = source_system || ':' || source_record_id
GROUP BY left_node, right_node, entity_key, match_rule, entity_size
HAVING right_keys > 1
