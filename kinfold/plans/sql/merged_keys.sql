-- Each key before and after the relation "merges" has joined whole entities.
WITH keys AS $assigned_nodes,
records AS (SELECT DISTINCT entity_key AS node FROM keys),
links AS (
    SELECT unnest([a.entity_key, b.entity_key]) AS node,
           unnest([b.entity_key, a.entity_key]) AS neighbour
    FROM merges
    JOIN keys a ON a.source_system = system_a AND a.source_record_id = record_id_a
    JOIN keys b ON b.source_system = system_b AND b.source_record_id = record_id_b)
SELECT source_system, source_record_id, keys.golden_id AS previous_golden_id, joined.golden_id,
       count(DISTINCT keys.entity_key) OVER (PARTITION BY joined.entity_key) AS merged_entities
FROM keys JOIN $whole_entities joined ON joined.node = keys.entity_key
