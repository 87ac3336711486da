-- The records that a run at "cutoff" sees, with their entities. The last run sees all rows.
WITH records AS (
    FROM $keyed_records
    WHERE ingestion_ts < (FROM cutoff) OR (FROM cutoff) = TIMESTAMP '2025-01-01'),
links AS $email_links
SELECT *, (FROM cutoff) AS run_ts FROM records JOIN $nearby_entities USING (node)
