WITH usable AS (
    SELECT source_system, source_record_id, nullif(email_norm, '') AS email,
           CASE WHEN len(phone_norm) = 10 THEN phone_norm END AS phone,
           nullif(name_norm, '') AS name, date_of_birth,
           nullif(trim(lower(address_line_1), ' '), '') AS street,
           nullif(trim(lower(postal_code), ' '), '') AS postal
    FROM $current_records),
pairs AS (
    SELECT l, r FROM usable l JOIN usable r ON l.email = r.email
    UNION SELECT l, r FROM usable l JOIN usable r ON l.phone = r.phone
    UNION SELECT l, r FROM usable l JOIN usable r
          ON l.name = r.name AND l.date_of_birth = r.date_of_birth)
SELECT l.source_system AS left_source_system, l.source_record_id AS left_source_record_id,
       r.source_system AS right_source_system, r.source_record_id AS right_source_record_id,
       l.email = r.email AS email_match, l.phone = r.phone AS phone_match,
       l.name = r.name AS name_match, l.date_of_birth = r.date_of_birth AS dob_match,
       (l.street = r.street)::INT + (l.postal = r.postal)::INT = 2 AS address_match,
       if(email_match, 'EMAIL_EXACT', if(phone_match, 'PHONE_EXACT', 'NAME_DOB')) AS match_rule,
       if(email_match, 100, if(phone_match, 90, 80)) AS match_score,
       if(email_match, 'AUTO_MATCH', 'SUSPECT') AS match_status
FROM pairs
WHERE r.source_system > l.source_system
