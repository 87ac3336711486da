WITH unparsed AS $raw_customers,
judged AS (
    SELECT *, source_record_id IS NULL AS MISSING_ID,
           coalesce(first_name, last_name, full_name, email, phone, date_of_birth::VARCHAR,
                    address_line_1, city, state, postal_code, country) IS NULL AS NO_ATTRIBUTES,
           birth_text IS NOT NULL AND date_of_birth IS NULL AS BAD_BIRTH_DATE,
           update_text IS NOT NULL AND source_updated_ts IS NULL AS BAD_UPDATE_TIME,
           len(regexp_extract_all(phone, '\d')) < 10 AS SHORT_PHONE,
           trim(email, ' ') = '' AS BLANK_EMAIL,
           MISSING_ID OR NO_ATTRIBUTES AS is_quarantined
    FROM $parsed_rows)
SELECT source_system, source_record_id, file_id, row_hash, problem,
       CASE problem WHEN 'BAD_BIRTH_DATE' THEN birth_text WHEN 'BAD_UPDATE_TIME' THEN update_text
                    WHEN 'SHORT_PHONE' THEN phone WHEN 'BLANK_EMAIL' THEN email END AS raw_value,
       is_quarantined
FROM (UNPIVOT judged
      ON MISSING_ID, NO_ATTRIBUTES, BAD_BIRTH_DATE, BAD_UPDATE_TIME, SHORT_PHONE, BLANK_EMAIL
      INTO NAME problem VALUE applies)
WHERE applies
