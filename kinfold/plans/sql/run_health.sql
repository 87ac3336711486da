-- The counts behind the health figures of a run at "cutoff".
WITH records AS (
    FROM $normalize_customers
    WHERE ingestion_ts < (FROM cutoff) OR (FROM cutoff) = TIMESTAMP '2025-01-01'),
members AS $run_members,
gold AS $golden_values
SELECT (FROM cutoff) AS run_ts, count(*) AS decision_count,
       avg((match_status = 'AUTO_MATCH')::INT) AS auto_match_rate,
       avg((match_status = 'SUSPECT')::INT) AS suspect_rate,
       ARRAY(SELECT golden_id FROM gold) AS ids,
       (SELECT count(*) - count(source_record_id) FROM records)
       + (SELECT count(*) FROM members ANTI JOIN gold USING (golden_id))
       + (SELECT count(*) FROM (
              SELECT 1 FROM records GROUP BY source_system, source_record_id HAVING count(*) > 1))
           AS issue_count
FROM $scored_pairs
