-- The records and entities of each of the four quarterly runs.
(WITH cutoff AS (SELECT TIMESTAMP '2024-04-01') FROM $run_members)
UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2024-07-01') FROM $run_members)
UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2024-10-01') FROM $run_members)
UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2025-01-01') FROM $run_members)
