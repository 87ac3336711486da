SELECT golden_id_a, golden_id_b, count(DISTINCT match_id) AS suspect_pairs,
       max(match_score) AS best_score,
       string_agg(DISTINCT match_rule, ',' ORDER BY match_rule) AS match_rules, merged_keys
FROM $suspects_across_entities
GROUP BY ALL
