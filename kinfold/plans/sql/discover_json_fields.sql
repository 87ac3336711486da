WITH objects AS (
    SELECT source_system, file_id, line_no, TRY_CAST(line_text AS JSON) AS doc,
           count(*) OVER (PARTITION BY source_system) AS source_lines
    FROM landing_lines JOIN file_manifest USING (file_id)
    WHERE file_format = 'JSON' AND json_type(doc) = 'OBJECT')
SELECT source_system,
       regexp_replace(replace(part.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS field_path,
       CASE WHEN part.type = 'VARCHAR' THEN 'string'
            WHEN part.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(part.type) END AS json_type,
       count(DISTINCT (file_id, line_no)) AS line_count, count(DISTINCT file_id) AS file_count,
       line_count / source_lines AS line_share
FROM objects, json_tree(doc) part
WHERE part.parent IS NOT NULL
GROUP BY source_system, field_path, json_type, source_lines
