SELECT source_system, replace(field, 'birth_text', 'date_of_birth') AS field_name,
       regexp_replace(regexp_replace(text, '[a-zA-Z]', 'A', 'g'), '\d', '9', 'g') AS value_pattern,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_system, field) AS row_share,
       min(text) AS example_value
FROM (UNPIVOT $raw_customers ON phone, postal_code, birth_text, source_updated_ts
      INTO NAME field VALUE text)
GROUP BY source_system, field, value_pattern
