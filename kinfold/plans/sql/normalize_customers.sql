SELECT *,
       lower(trim(email, ' ')) AS email_norm,
       regexp_extract(regexp_replace(phone, '\D', '', 'g'), '\d{0,10}\z') AS phone_norm,
       trim(regexp_replace(lower(concat(full_name)), '[^a-z0-9 ]', '', 'g'), ' ') AS name_norm,
       md5(ifnull(email, '~NULL~')) AS email_hash,
       md5(ifnull(phone, '~NULL~')) AS phone_hash,
       md5(concat(full_name, '|', date_of_birth)) AS name_dob_hash,
       md5(concat(address_line_1, '|', postal_code)) AS address_hash
FROM $stage_customers
