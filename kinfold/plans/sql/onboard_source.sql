WITH contacts AS (
    SELECT TRY_CAST(line_text AS JSON) AS doc
    FROM landing_lines JOIN file_manifest USING (file_id)
    WHERE source_system = 'SUPPORT'),
unparsed AS (
    FROM $raw_customers
    UNION ALL BY NAME
    SELECT 'SUPPORT' AS source_system, doc ->> 'contact_id' AS source_record_id,
           doc ->> '/profile/name' AS name, doc ->> '/profile/country' AS country,
           doc ->> 'phone' AS phone, doc ->> 'updated_at' AS source_updated_ts,
           [entry ->> 'address' FOR entry IN json_extract(doc, '$.emails[*]')
            IF json_extract(entry, 'verified')::VARCHAR = 'true'][1] AS email
    FROM contacts),
records AS (
    SELECT *, source_system || ':' || source_record_id AS node
    FROM $parsed_rows
    WHERE node IS NOT NULL),
links AS $email_links,
members AS (FROM records JOIN $nearby_entities USING (node))
FROM $golden_values
JOIN (
    SELECT golden_id, count(DISTINCT node) AS key_count,
           count(DISTINCT node) FILTER (source_system = 'SUPPORT') AS support_keys
    FROM members
    GROUP BY ALL) USING (golden_id)
