WITH RECURSIVE claims AS (
    SELECT golden_id, attribute_name, source_system, arg_min(attribute_value, place) AS claim
    FROM $competing_values
    WHERE attribute_name IN ('FULL_NAME', 'EMAIL', 'PHONE', 'COUNTRY')
    GROUP BY golden_id, attribute_name, source_system
    QUALIFY count(*) OVER (PARTITION BY golden_id, attribute_name) > 1),
steps (attribute_name, source_system, contest_count, trust, step) AS (
    SELECT attribute_name, source_system, count(*), 1::DOUBLE, 0 FROM claims GROUP BY 1, 2
    UNION ALL
    SELECT attribute_name, source_system, count(*), avg(support), step + 1
    FROM (
        SELECT *, sum(trust) OVER (PARTITION BY golden_id, attribute_name, claim)
                  / sum(trust) OVER (PARTITION BY golden_id, attribute_name) AS support
        FROM claims JOIN steps USING (attribute_name, source_system)
        WHERE step < 10)
    GROUP BY attribute_name, source_system, step)
SELECT * EXCLUDE (step) FROM steps WHERE step = 10
