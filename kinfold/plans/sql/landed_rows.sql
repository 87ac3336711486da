-- The good lines of all manifest files, staged but for their load time and row hash.
WITH unparsed AS (
    SELECT file_id, line_no, source_system, fields[1] AS source_record_id,
           if(source_system = 'STRIPE', fields[2], NULL) AS name,
           if(source_system = 'STRIPE', [NULL, NULL] || fields[3:4], fields[2:10]) AS details,
           details[1] AS first_name, details[2] AS last_name, details[3] AS email,
           details[4] AS phone, details[5] AS birth_text, details[6] AS address_line_1,
           details[7] AS city, details[8] AS state, details[9] AS postal_code,
           fields[-3] AS country, fields[-2] AS customer_status, fields[-1] AS source_updated_ts
    FROM $landed_fields
    WHERE fields IS NOT NULL)
SELECT file_id, line_no, source_system, source_record_id, first_name, last_name, full_name, email,
       phone, date_of_birth, address_line_1, city, state, postal_code, country, customer_status,
       source_updated_ts
FROM $parsed_rows
