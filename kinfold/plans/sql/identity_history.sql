WITH runs AS (
    SELECT DISTINCT source_system, source_record_id, golden_id, run_ts FROM $quarterly_members),
stretches AS (
    SELECT *, datediff('quarter', DATE '2024-01-01', run_ts) - row_number() OVER (
               PARTITION BY source_system, source_record_id, golden_id ORDER BY run_ts) AS stretch
    FROM runs)
SELECT source_system, source_record_id, golden_id, min(run_ts) AS first_seen_ts,
       max(run_ts) AS last_seen_ts, last_seen_ts = TIMESTAMP '2025-01-01' AS is_current
FROM stretches
GROUP BY source_system, source_record_id, golden_id, stretch
