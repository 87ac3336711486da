WITH cells AS (
    SELECT source_system, key AS column_name, doc ->> key AS text
    FROM (
        SELECT *, unnest(json_keys(doc)) AS key
        FROM (SELECT 'CRM' AS source_system, to_json(raw) AS doc FROM crm_customer_raw raw
              UNION ALL SELECT 'ERP', to_json(raw) FROM erp_customer_raw raw
              UNION ALL SELECT 'STRIPE', to_json(raw) FROM stripe_customer_raw raw))
    WHERE key NOT IN ('file_id', 'ingestion_ts', 'row_hash'))
SELECT source_system, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(DISTINCT text) AS distinct_count, max(len(text))::INT AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value,
       nullif(max(frequency), 0) AS top_count
FROM (SELECT *, count(text) OVER (PARTITION BY source_system, column_name, text) AS frequency
      FROM cells)
GROUP BY ALL
