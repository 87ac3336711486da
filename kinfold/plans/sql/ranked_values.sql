-- The non-null attributes of the relation "members", each with its place among its rivals.
SELECT * REPLACE (upper(attribute_name) AS attribute_name),
       list_position(['CRM', 'ERP', 'STRIPE', 'SUPPORT'], source_system)::INT AS source_priority,
       row_number() OVER (
           PARTITION BY golden_id, attribute_name
           ORDER BY NOT (source_system = 'SUPPORT' AND attribute_name = 'email'), source_priority,
                    source_updated_ts DESC NULLS LAST, source_record_id, attribute_value) AS place
FROM (
    UNPIVOT (
        SELECT golden_id, source_system, source_record_id, source_updated_ts,
               first_name, last_name, full_name, email, phone,
               date_of_birth::VARCHAR AS date_of_birth,
               address_line_1, city, state, postal_code, country
        FROM members)
    ON first_name, last_name, full_name, email, phone, date_of_birth,
       address_line_1, city, state, postal_code, country
    INTO NAME attribute_name VALUE attribute_value)
