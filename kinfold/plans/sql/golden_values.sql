-- The winning values of each entity in the relation "members", and the systems they came from.
SELECT golden_id, won['FIRST_NAME'] AS first_name, won['LAST_NAME'] AS last_name,
       won['FULL_NAME'] AS full_name,
       won['EMAIL'] AS email, origin['EMAIL'] AS email_source_system,
       won['PHONE'] AS phone, origin['PHONE'] AS phone_source_system,
       won['DATE_OF_BIRTH']::DATE AS date_of_birth,
       won['ADDRESS_LINE_1'] AS address_line_1, won['CITY'] AS city, won['STATE'] AS state,
       won['POSTAL_CODE'] AS postal_code, won['COUNTRY'] AS country,
       greatest(origin['FIRST_NAME'], origin['LAST_NAME'], origin['FULL_NAME'])
           AS name_source_system,
       origin['ADDRESS_LINE_1'] AS address_source_system
FROM (
    SELECT golden_id,
           map_from_entries(list((attribute_name, attribute_value))) AS won,
           map_from_entries(list((attribute_name, source_system))) AS origin
    FROM $ranked_values
    WHERE place = 1
    GROUP BY golden_id)
