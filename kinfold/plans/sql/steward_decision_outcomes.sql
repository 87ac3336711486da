WITH records AS $keyed_records, decisions AS $weighed_decisions, placed AS $decided_entities
SELECT decision_type, decision_id,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN decision_type = 'REJECT' AND one.entity_key = other.entity_key
              OR decision_type = 'DETACH' AND one.key_count > 1 THEN 'REJOINED'
            ELSE 'HOLDS' END AS outcome,
       one.entity_key AS entity_key_a, other.entity_key AS entity_key_b
FROM decisions LEFT JOIN placed one ON one.node = a LEFT JOIN placed other ON other.node = b
