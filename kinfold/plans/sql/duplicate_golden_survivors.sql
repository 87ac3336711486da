FROM (
    SELECT golden_id, upper(attribute) AS attribute_name, count(*) AS row_count,
           count(DISTINCT survivor) AS distinct_values
    FROM (UNPIVOT legacy_golden ON full_name, email, phone INTO NAME attribute VALUE survivor)
    GROUP BY ALL
    UNION ALL
    SELECT golden_id, 'RECORD', count(*), NULL FROM legacy_golden GROUP BY golden_id)
WHERE row_count > 1
