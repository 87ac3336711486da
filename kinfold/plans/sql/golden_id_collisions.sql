WITH widths AS (SELECT unnest([4, 6, 8, 10, 12, 16]) AS id_width),
ids AS (
    SELECT id_width, count(DISTINCT entity_key) AS holders
    FROM widths, $assign_entities
    GROUP BY id_width, md5(entity_key)[:id_width])
SELECT id_width, ifnull(sum(holders), 0)::BIGINT AS entity_count, count(holders) AS distinct_ids,
       count(*) FILTER (holders > 1) AS colliding_ids,
       entity_count - distinct_ids + colliding_ids AS colliding_entities
FROM widths LEFT JOIN ids USING (id_width)
GROUP BY id_width
