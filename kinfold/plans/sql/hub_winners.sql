-- The winning values of the hub's latest run, by entity key.
WITH records AS $delivered_records,
decisions AS $weighed_decisions,
members AS (
    SELECT * REPLACE (entity_key AS golden_id) FROM records JOIN $decided_entities USING (node))
SELECT * RENAME (golden_id AS entity_key) FROM $ruled_winners
