-- The number of "links" from each node of "records" to the lowest node it is connected to.
WITH RECURSIVE search (node, entity_key, hops) USING KEY (node) AS (
    SELECT node, entity_key, 0 FROM $whole_entities WHERE node = entity_key
    UNION ALL
    SELECT DISTINCT neighbour, entity_key, hops + 1
    FROM search JOIN links USING (node)
    WHERE neighbour NOT IN (SELECT node FROM recurring.search))
FROM search
