WITH records AS $keyed_records
SELECT *, pair_count / nullif(sum(pair_count) OVER (PARTITION BY candidate_rule), 0) AS pair_share
FROM (
    SELECT candidate_rule, candidate_key,
           count(DISTINCT source_record_id) FILTER (source_system = 'CRM') AS crm_keys,
           count(DISTINCT source_record_id) FILTER (source_system = 'ERP') AS erp_keys,
           count(DISTINCT source_record_id) FILTER (source_system = 'STRIPE') AS stripe_keys,
           crm_keys * erp_keys + (crm_keys + erp_keys) * stripe_keys AS pair_count
    FROM $block_rows
    GROUP BY candidate_rule, candidate_key)
WHERE crm_keys + erp_keys + stripe_keys > 1
