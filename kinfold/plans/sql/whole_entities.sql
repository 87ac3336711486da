-- Each node of "records" under the lowest node that any chain of the "links" reaches.
WITH RECURSIVE reach (node, origin) AS (
    SELECT DISTINCT node, node FROM records
    UNION
    SELECT neighbour, min(origin) FROM reach JOIN links USING (node) GROUP BY neighbour)
SELECT node, min(origin) AS entity_key, upper('g' || md5(entity_key)[:12]) AS golden_id
FROM reach
GROUP BY node
