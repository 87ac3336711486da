WITH members AS $entity_members
SELECT *, 'ACTIVE' AS customer_status, 1 AS golden_version, 'ACTIVE' AS record_status,
       TIMESTAMP '2025-01-01' AS created_ts, created_ts AS updated_ts
FROM $golden_values
