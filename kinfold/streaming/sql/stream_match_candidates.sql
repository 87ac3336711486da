WITH records AS $keyed_records
SELECT * EXCLUDE (candidate_key), candidate_key FROM $block_pairs
