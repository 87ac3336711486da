-- The lines that are neither headers nor empty, with their fields; null for a bad line.
WITH lines AS (
    SELECT *, TRY_CAST(line_text AS JSON) AS doc,
           string_split(CASE source_system
               WHEN 'CRM' THEN 'customer_id first_name last_name email phone dob address'
                               || ' city state postal_code'
               WHEN 'ERP' THEN 'customer_number name_first name_last email_address telephone'
                               || ' birth_date billing_address city state postal_code'
               ELSE 'customer_id name email phone'
           END || ' country status source_updated_ts', ' ') AS names,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS pieces
    FROM landing_lines JOIN file_manifest USING (file_id)
    WHERE line_text <> '' AND (file_format, line_no) <> ('CSV', 1))
SELECT file_id, line_no, source_system,
       CASE WHEN file_format <> 'CSV' AND json_type(doc) = 'OBJECT'
            THEN [doc ->> name FOR name IN names]
            WHEN file_format = 'CSV' AND len(pieces) = len(names)
                 AND array_to_string(pieces, ',') = line_text
            THEN [nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '')
                  FOR piece IN pieces]
       END AS fields
FROM lines
