WITH records AS $normalize_customers
SELECT *, TIMESTAMP '2025-01-01' AS created_ts FROM $block_pairs
