-- Each node of "records" under the lowest node that three of the "links" reach.
WITH RECURSIVE reach (node, origin, steps) AS (
    SELECT DISTINCT node, node, 0 FROM records
    UNION
    SELECT neighbour, min(origin), steps + 1
    FROM reach JOIN links USING (node)
    WHERE steps < 3
    GROUP BY neighbour, steps)
SELECT node, min(origin) AS entity_key, upper('g' || md5(entity_key)[:12]) AS golden_id
FROM reach
GROUP BY node
