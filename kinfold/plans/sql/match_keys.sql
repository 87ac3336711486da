SELECT source_system, source_record_id, source_system || ':' || source_record_id AS qualified_id,
       md5(email_norm || '|' || phone_norm) AS email_phone_key,
       md5(name_norm || '|' || date_of_birth) AS name_dob_key,
       md5(name_norm || '|' || postal_code) AS name_postal_key
FROM $normalize_customers
