WITH merges AS (FROM steward_requests WHERE request_type = 'MERGE')
FROM $merged_keys
