WITH records AS (SELECT DISTINCT source_system, source_record_id, node FROM $keyed_records),
links AS $email_and_phone_links,
distances AS $anchor_distances,
steps AS (
    SELECT links.node, hops + 1 AS hops, min(neighbour) AS via_node,
           arg_min(rule, neighbour) AS via_rule
    FROM links JOIN distances ON distances.node = neighbour
    GROUP BY ALL)
SELECT source_system, source_record_id, entity_key, hops, via_node, via_rule
FROM records JOIN distances USING (node) LEFT JOIN steps USING (node, hops)
