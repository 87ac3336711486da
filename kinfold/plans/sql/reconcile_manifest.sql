SELECT source_system, file_id, load_status, declared_rows,
       count(row_hash) AS raw_rows, count(DISTINCT ingestion_ts) AS loads,
       CASE WHEN load_status IS NULL THEN 'UNREGISTERED'
            WHEN load_status <> 'LOADED' AND raw_rows > 0 THEN 'PARTIAL'
            WHEN load_status <> 'LOADED' THEN 'WAITING'
            WHEN loads > 1 THEN 'LOADED_TWICE'
            WHEN declared_rows <> raw_rows THEN 'COUNT_MISMATCH'
            ELSE 'OK' END AS finding
FROM file_manifest FULL JOIN $raw_customers USING (source_system, file_id)
GROUP BY 1, 2, 3, 4
