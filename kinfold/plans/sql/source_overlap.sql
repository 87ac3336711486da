WITH held AS (SELECT unnest([golden_id_a, golden_id_b]) FROM $suspects_across_entities)
SELECT sources, count(*) AS entity_count, sum(keys)::BIGINT AS key_count,
       max(keys) AS largest_entity, count(*) FILTER (golden_id IN (FROM held)) AS held_for_review,
       count(*) / sum(count(*)) OVER () AS entity_share
FROM (
    SELECT golden_id, string_agg(DISTINCT source_system, '+' ORDER BY source_system) AS sources,
           count(*) AS keys
    FROM $assign_entities
    GROUP BY golden_id)
GROUP BY sources
