WITH records AS $keyed_records,
detached AS (
    SELECT node
    FROM records
    SEMI JOIN steward_requests
      ON request_type = 'DETACH' AND system_a = source_system AND record_id_a = source_record_id),
links AS (FROM $email_links WHERE node NOT IN (FROM detached) AND neighbour NOT IN (FROM detached))
SELECT source_system, source_record_id, earlier.golden_id AS previous_golden_id, later.golden_id,
       node IN (FROM detached) AS is_detached
FROM $assigned_nodes earlier JOIN $nearby_entities later USING (node)
