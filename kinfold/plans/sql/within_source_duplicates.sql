SELECT source_system, source_record_id, match_rule,
       count(*) OVER alike AS group_size, min(source_record_id) OVER alike AS first_record_id
FROM (
    UNPIVOT (
        SELECT source_system, source_record_id, nullif(email_norm, '') AS EMAIL_EXACT,
               CASE WHEN len(phone_norm) = 10 THEN phone_norm END AS PHONE_EXACT,
               nullif(name_norm, '') || date_of_birth AS NAME_DOB
        FROM $current_records)
    ON EMAIL_EXACT, PHONE_EXACT, NAME_DOB INTO NAME match_rule VALUE shared)
WINDOW alike AS (PARTITION BY source_system, match_rule, shared)
QUALIFY group_size > 1
