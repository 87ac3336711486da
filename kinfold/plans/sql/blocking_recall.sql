WITH records AS $keyed_records,
keys AS (SELECT DISTINCT source_system, node FROM records),
approved AS (
    FROM $standing_reviews
    WHERE decision = 'APPROVE' AND system_a <> system_b
      AND left_node IN (SELECT node FROM keys) AND right_node IN (SELECT node FROM keys)),
found AS (
    SELECT DISTINCT unnest([candidate_rule, 'ANY']) AS rule,
           left_source_system || ':' || left_source_record_id AS left_node,
           right_source_system || ':' || right_source_record_id AS right_node
    FROM $block_pairs),
systems AS (SELECT count(*) AS size FROM keys GROUP BY source_system)
SELECT rule AS candidate_rule, count(found.left_node) AS candidate_pairs,
       candidate_pairs / (SELECT nullif(sum(size) ^ 2 - sum(size ^ 2), 0) / 2 FROM systems)
           AS pair_fraction,
       (SELECT count(*) FROM approved) AS approved_pairs, count(review_id) AS found_pairs,
       found_pairs / (SELECT nullif(count(*), 0) FROM approved) AS recall
FROM unnest(['EMAIL_EXACT', 'PHONE_EXACT', 'NAME_DOB', 'ANY']) AS rules (rule)
LEFT JOIN found USING (rule)
LEFT JOIN approved USING (left_node, right_node)
GROUP BY rule
