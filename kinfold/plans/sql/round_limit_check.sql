WITH records AS $keyed_records, links AS $email_links
SELECT rounds_needed, count(*) AS component_count, sum(keys)::BIGINT AS key_count,
       sum(entities)::BIGINT AS assigned_entities
FROM (
    SELECT max(hops) AS rounds_needed, count(*) AS keys, count(DISTINCT near.entity_key) AS entities
    FROM $anchor_distances whole JOIN $nearby_entities near USING (node)
    GROUP BY whole.entity_key)
GROUP BY ALL
