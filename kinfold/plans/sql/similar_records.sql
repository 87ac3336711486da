-- Every pair that approx_similar_records should find, with its exact similarity.
WITH texts AS (
    SELECT source_system, source_record_id AS id,
           regexp_replace(lower(concat(full_name, address_line_1, postal_code)),
                          '[^a-z0-9]', '', 'g') AS text
    FROM $current_records
    WHERE name_norm <> '' AND address_line_1 <> ''),
trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY source_system, id) AS size
    FROM (SELECT DISTINCT source_system, id, text[i:i + 2] AS trigram
          FROM (SELECT *, unnest(range(1, len(text) - 1)) AS i FROM texts)))
SELECT crm.id AS crm_record_id, erp.id AS erp_record_id,
       count(*) / (crm.size + erp.size - count(*)) AS similarity
FROM trigrams crm JOIN trigrams erp USING (trigram)
WHERE crm.source_system = 'CRM' AND erp.source_system = 'ERP'
GROUP BY crm.id, erp.id, crm.size, erp.size
HAVING similarity >= 0.7
