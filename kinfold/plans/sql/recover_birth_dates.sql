WITH formats (name, shape) AS (
    VALUES ('yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
           ('MM/dd/yyyy', '\d\d/\d\d/\d{4}'),
           ('dd-MMM-yyyy', '\d\d-[A-Za-z]{3}-\d{4}'),
           ('yyyyMMdd', '\d{8}'))
SELECT source_system, source_record_id, birth_text AS raw_text,
       if(name IS NULL, NULL, parsed::DATE) AS date_of_birth, name AS matched_format
FROM (
    SELECT * EXCLUDE (name), trim(birth_text, ' ') AS text,
           try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y', '%Y%m%d']) AS parsed
    FROM $raw_customers)
LEFT JOIN formats ON regexp_full_match(text, shape) AND year(parsed) >= 1
WHERE source_system <> 'STRIPE'
