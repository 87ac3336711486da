-- The entity of each node of "records" under the relation "decisions".
WITH sound AS (FROM decisions WHERE flaw IS NULL),
links AS (
    FROM $email_links
    WHERE node NOT IN (SELECT a FROM sound WHERE decision_type = 'DETACH')
      AND neighbour NOT IN (SELECT a FROM sound WHERE decision_type = 'DETACH')
      AND list_sort([node, neighbour])
          NOT IN (SELECT list_sort([a, b]) FROM sound WHERE decision_type = 'REJECT')
    UNION ALL
    SELECT unnest([a, b]), unnest([b, a]) FROM sound WHERE decision_type IN ('MERGE', 'APPROVE'))
SELECT *, count(*) OVER (PARTITION BY entity_key) AS key_count FROM $whole_entities
