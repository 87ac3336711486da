WITH named AS (FROM $current_records WHERE name_norm <> '' AND postal_code <> '')
SELECT crm.source_record_id AS crm_record_id, erp.source_record_id AS erp_record_id,
       levenshtein(crm.name_norm, erp.name_norm)::INT AS edit_distance,
       (100 - ceil(100 * edit_distance / greatest(len(crm.name_norm), len(erp.name_norm))))::INT
           AS name_score,
       if(name_score >= 90, 'AUTO_MATCH', if(name_score >= 70, 'SUSPECT', 'NO_MATCH'))
           AS match_status
FROM named crm JOIN named erp USING (date_of_birth, postal_code)
WHERE crm.source_system = 'CRM' AND erp.source_system = 'ERP'
