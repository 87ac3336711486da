-- All raw rows under canonical names, with dates and times still as text.
SELECT 'CRM' AS source_system,
       * RENAME (customer_id AS source_record_id, dob AS birth_text, address AS address_line_1)
FROM crm_customer_raw
UNION ALL BY NAME
SELECT 'ERP' AS source_system,
       * RENAME (customer_number AS source_record_id, name_first AS first_name,
                 name_last AS last_name, email_address AS email, telephone AS phone,
                 birth_date AS birth_text, billing_address AS address_line_1)
FROM erp_customer_raw
UNION ALL BY NAME
SELECT 'STRIPE' AS source_system, * RENAME (customer_id AS source_record_id)
FROM stripe_customer_raw
