-- The relation "unparsed", shaped like raw_customers, with its name, date and time read.
SELECT * EXCLUDE (source_updated_ts),
       coalesce(name, first_name || ' ' || last_name) AS full_name,
       CASE WHEN birth_text SIMILAR TO '\d{4}-\d\d-\d\d' AND birth_text >= '0001'
            THEN TRY_CAST(birth_text AS DATE) END AS date_of_birth,
       u.source_updated_ts AS update_text,
       CASE WHEN update_text >= '0001' AND update_text SIMILAR TO
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
            THEN TRY_CAST(regexp_extract(update_text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
       END AS source_updated_ts
FROM unparsed u
