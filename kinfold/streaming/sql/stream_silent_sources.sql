SELECT source_system, ingestion_ts AS last_load_ts,
       lead(ingestion_ts) OVER (PARTITION BY source_system ORDER BY ingestion_ts) AS resumed_ts,
       epoch(coalesce(resumed_ts, max(ingestion_ts) OVER ()) - ingestion_ts) / 3600 AS silent_hours
FROM (SELECT DISTINCT source_system, ingestion_ts FROM $raw_customers)
QUALIFY silent_hours > 24
