SELECT golden_id, attribute_name, count(*) AS distinct_values,
       any_value(attribute_value) FILTER (survives) AS surviving_value,
       any_value(support) FILTER (survives) AS surviving_support,
       first(attribute_value ORDER BY survives, support DESC, attribute_value) AS rival_value,
       max(support) FILTER (NOT survives) AS rival_support
FROM (
    SELECT golden_id, attribute_name, attribute_value, min(place) = 1 AS survives,
           count(DISTINCT (source_system, source_record_id)) AS support
    FROM $competing_values
    GROUP BY ALL)
GROUP BY ALL
HAVING distinct_values > 1
