WITH records AS (SELECT DISTINCT source_system, source_record_id, node FROM $keyed_records),
links AS $email_and_phone_links
SELECT source_system, source_record_id, entity_key, golden_id,
       count(*) OVER (PARTITION BY entity_key) AS entity_size
FROM records JOIN $whole_entities USING (node)
