WITH records AS (
    SELECT *, source_system || ':' || source_record_id AS node FROM $current_records),
links AS $email_links,
members AS (FROM records JOIN $whole_entities USING (node))
FROM $golden_values
JOIN (SELECT golden_id, count(*) AS key_count FROM members GROUP BY ALL) USING (golden_id)
