WITH unparsed AS $raw_customers
SELECT source_system, source_record_id, file_id, first_name, last_name, full_name, email, phone,
       date_of_birth, address_line_1, NULL::VARCHAR AS address_line_2, city, state, postal_code,
       country, status AS customer_status, source_updated_ts, ingestion_ts, row_hash
FROM $parsed_rows
