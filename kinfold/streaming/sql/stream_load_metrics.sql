SELECT source_system, ingestion_ts::DATE::TIMESTAMP AS window_start, count(*) AS row_count,
       count(DISTINCT file_id) AS file_count, count(*) - count(source_record_id) AS missing_ids,
       count(*) - count(source_updated_ts) AS undated_rows,
       count(*) FILTER (ingestion_ts > source_updated_ts + INTERVAL 168 HOUR) AS late_rows
FROM $stage_customers
GROUP BY ALL
