SELECT run_ts, decision_count, auto_match_rate, suspect_rate, len(ids) AS golden_count,
       1 - len(list_intersect(ids, lag(ids, 1, []) OVER (ORDER BY run_ts))) / nullif(len(ids), 0)
           AS new_golden_id_rate,
       issue_count
FROM ((WITH cutoff AS (SELECT TIMESTAMP '2024-04-01') FROM $run_health)
      UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2024-07-01') FROM $run_health)
      UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2024-10-01') FROM $run_health)
      UNION ALL (WITH cutoff AS (SELECT TIMESTAMP '2025-01-01') FROM $run_health))
