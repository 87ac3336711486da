-- On a correct build only two tests can fail: those that see null ids and repeated keys.
WITH offenders AS (
    SELECT 'staged.source_record_id.not_null' AS failed_test
    FROM $raw_customers
    WHERE source_record_id IS NULL
    UNION ALL
    SELECT 'crosswalk.no_duplicates' FROM $keyed_records GROUP BY node HAVING count(*) > 1)
SELECT test_name, count(failed_test) AS failures, failures = 0 AS passed
FROM unnest([
    'staged.source_system.not_null', 'staged.source_record_id.not_null',
    'staged.source_system.accepted_values',
    'identity.golden_id.not_null', 'identity.source_system.not_null',
    'identity.source_record_id.not_null', 'identity.one_golden',
    'crosswalk.golden_id.not_null', 'crosswalk.has_identity', 'crosswalk.no_duplicates',
    'lineage.golden_id.not_null', 'lineage.attribute_name.not_null', 'lineage.one_survivor',
    'golden.golden_id.not_null', 'golden.golden_id.unique', 'golden.no_duplicates',
    'priority.source_system.not_null', 'priority.priority.not_null',
    'priority.source_system.unique']) AS tests (test_name)
LEFT JOIN offenders ON failed_test = test_name
GROUP BY test_name
