-- The winner of each entity and attribute in the relation "members", under the attribute rules.
WITH ruled AS (
    SELECT candidate.*, preferred_source,
           if(rules.survivorship_rule IN ('MOST_RECENT', 'MOST_FREQUENT'),
              rules.survivorship_rule, 'SOURCE_PRIORITY_THEN_RECENCY') AS rule,
           count(DISTINCT (source_system, source_record_id))
               OVER (PARTITION BY golden_id, candidate.attribute_name, attribute_value) AS holders
    FROM $ranked_values candidate
    LEFT JOIN attribute_rules rules ON rules.attribute_name = CASE
        WHEN candidate.attribute_name LIKE '%NAME' THEN 'NAME'
        WHEN candidate.attribute_name IN ('EMAIL', 'PHONE', 'DATE_OF_BIRTH')
        THEN candidate.attribute_name
        ELSE 'ADDRESS' END)
SELECT golden_id, attribute_name, attribute_value, source_system, source_record_id,
       rule AS survivorship_rule
FROM ruled
QUALIFY 1 = row_number() OVER (
    PARTITION BY golden_id, attribute_name
    ORDER BY if(rule = 'MOST_RECENT', source_updated_ts, NULL) DESC NULLS LAST,
             if(rule = 'MOST_FREQUENT', holders, 0) DESC,
             source_system IS DISTINCT FROM preferred_source, place)
