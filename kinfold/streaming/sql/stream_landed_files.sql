WITH due AS (
    SELECT file_id FROM $new_files
    UNION
    SELECT file_id
    FROM file_manifest
    WHERE load_status = 'FAILED' AND source_system IN ('CRM', 'ERP', 'STRIPE'))
SELECT file_id, file_manifest.source_system,
       CASE WHEN file_id IN (FROM due) THEN 'LOADED'
            WHEN file_manifest.source_system IS NULL THEN 'UNREGISTERED'
            ELSE 'SKIPPED' END AS outcome,
       count(*) AS line_count, count(fields) AS loaded_rows,
       count(parsed.source_system) - count(fields) AS bad_lines
FROM landing_lines
LEFT JOIN file_manifest USING (file_id)
LEFT JOIN (FROM $landed_fields SEMI JOIN due USING (file_id)) parsed USING (file_id, line_no)
GROUP BY file_id, file_manifest.source_system
