-- The golden values of a run at "cutoff" over the relation "repaired". The last run sees all rows.
WITH records AS (
    FROM repaired WHERE ingestion_ts < (FROM cutoff) OR (FROM cutoff) = TIMESTAMP '2025-01-01'),
links AS $email_links,
members AS (FROM records JOIN $nearby_entities USING (node))
SELECT *, (FROM cutoff) AS run_ts FROM $golden_values
