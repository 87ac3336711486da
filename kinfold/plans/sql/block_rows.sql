-- Each row of the relation "records" once per exact rule that can block it.
UNPIVOT (
    SELECT source_system, source_record_id, ingestion_ts,
           md5(email) AS EMAIL_EXACT,
           CASE WHEN len(phone_norm) = 10 THEN phone_hash END AS PHONE_EXACT,
           CASE WHEN date_of_birth IS NOT NULL THEN name_dob_hash END AS NAME_DOB
    FROM records)
ON EMAIL_EXACT, PHONE_EXACT, NAME_DOB INTO NAME candidate_rule VALUE candidate_key
