-- What load_landed_files returns, except for the row_hash, whose recipe is free.
SELECT *, TIMESTAMP '2025-01-01' AS ingestion_ts
FROM $landed_rows SEMI JOIN $new_files USING (file_id)
