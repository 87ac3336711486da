-- The versions of the quarterly golden values in the relation "golden_by_run".
WITH runs AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (run_ts))) AS card, run_ts FROM golden_by_run),
stretches AS (
    SELECT *, datediff('quarter', DATE '2024-01-01', run_ts)
              - row_number() OVER (PARTITION BY card ORDER BY run_ts) AS stretch
    FROM runs)
SELECT unnest(card),
       (row_number() OVER (PARTITION BY card.golden_id ORDER BY min(run_ts)))::INT
           AS golden_version,
       min(run_ts) AS valid_from,
       nullif(max(run_ts), TIMESTAMP '2025-01-01') + INTERVAL 3 MONTH AS valid_to
FROM stretches
GROUP BY card, stretch
