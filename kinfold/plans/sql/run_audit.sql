SELECT *, TIMESTAMP '2025-01-01' AS run_ts
FROM (
    SELECT *, count(*) AS rows_written
    FROM (
        SELECT 'STAGING' AS process_name, source_system FROM $stage_customers
        UNION ALL SELECT 'IDENTITY', source_system FROM $customer_identity
        UNION ALL SELECT 'MATCH_CANDIDATES', left_source_system FROM $match_candidates
        UNION ALL SELECT 'MATCH_DECISIONS_AUTO', left_source_system
                  FROM $match_scores WHERE match_status = 'AUTO_MATCH')
    GROUP BY process_name, source_system
    UNION ALL SELECT 'GOLDEN', 'ALL', count(*) FROM $master_customers)
