WITH members AS (
    SELECT *, source_system || ':' || source_record_id AS node,
           email_norm <> '' AND count(*) OVER holders <= 20
               AND count(DISTINCT source_system) OVER holders > 1 AS is_trusted,
           upper('g' || md5(if(is_trusted, min(node) OVER holders, node))[:12]) AS golden_id
    FROM $current_records
    WINDOW holders AS (PARTITION BY email_norm))
FROM $golden_values
JOIN (SELECT golden_id, count(*) AS key_count FROM members GROUP BY ALL) USING (golden_id)
