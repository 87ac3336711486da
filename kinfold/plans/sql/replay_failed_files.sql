SELECT file_id, source_system, ifnull(leftover, 0) AS rows_before,
       if(has_lines, ifnull(good, 0), rows_before) AS rows_after, ifnull(bad, 0) AS bad_lines,
       if(has_lines, 'LOADED', 'FAILED') AS load_status
FROM file_manifest
LEFT JOIN (SELECT file_id, source_system, count(*) AS leftover FROM $raw_customers GROUP BY ALL)
    USING (file_id, source_system)
LEFT JOIN (SELECT DISTINCT file_id, true AS has_lines FROM landing_lines) USING (file_id)
LEFT JOIN (SELECT file_id, count(fields) AS good, count(*) - count(fields) AS bad
           FROM $landed_fields GROUP BY ALL) USING (file_id)
WHERE file_manifest.load_status = 'FAILED' AND source_system IN ('CRM', 'ERP', 'STRIPE')
