WITH keys AS (
    SELECT entity_key, min(old.golden_id) AS old_id
    FROM $assign_entities JOIN legacy_identity old USING (source_system, source_record_id)
    WHERE is_current AND old.golden_id IS NOT NULL
    GROUP BY source_system, source_record_id, entity_key),
mates AS (
    SELECT *, count(*) OVER (PARTITION BY old_id) AS in_old,
           count(*) OVER (PARTITION BY entity_key) AS in_new,
           count(*) OVER (PARTITION BY old_id, entity_key) AS in_both
    FROM keys)
SELECT count(*) AS key_count, count(DISTINCT old_id) AS old_groups,
       count(DISTINCT entity_key) AS new_groups,
       (ifnull(sum(in_old - 1), 0) // 2)::BIGINT AS old_pairs,
       (ifnull(sum(in_new - 1), 0) // 2)::BIGINT AS new_pairs,
       (ifnull(sum(in_both - 1), 0) // 2)::BIGINT AS common_pairs,
       common_pairs / nullif(new_pairs, 0) AS pair_precision,
       common_pairs / nullif(old_pairs, 0) AS pair_recall,
       avg(in_both / in_new) AS key_precision, avg(in_both / in_old) AS key_recall
FROM mates
