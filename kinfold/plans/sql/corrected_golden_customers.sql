WITH records AS $keyed_records,
decisions AS $weighed_decisions,
members AS (FROM records JOIN $decided_entities USING (node))
FROM $golden_values JOIN (SELECT DISTINCT golden_id, key_count FROM members) USING (golden_id)
