-- The graded combinations of rows of each candidate pair in the relation "records".
WITH combinations AS (
    SELECT pair.*, l, r
    FROM (SELECT DISTINCT * EXCLUDE (candidate_key, candidate_rule) FROM $block_pairs) pair
    JOIN records l
      ON l.source_system = left_source_system AND l.source_record_id = left_source_record_id
    JOIN records r
      ON r.source_system = right_source_system AND r.source_record_id = right_source_record_id)
SELECT * EXCLUDE (l, r),
       ifnull(l.email = r.email, false) AS email_match,
       CASE WHEN coalesce(l.phone, r.phone) IS NOT NULL
            THEN ifnull(l.phone = r.phone AND len(l.phone_norm) = 10, false) END AS phone_match,
       ifnull(nullif(l.name_norm, '') = r.name_norm, false) AS name_match,
       if(l.date_of_birth IS NULL, false, l.date_of_birth = r.date_of_birth) AS dob_match,
       ifnull(l.address_line_1 || concat('|', l.postal_code)
            = r.address_line_1 || concat('|', r.postal_code), false) AS address_match,
       ['EMAIL_EXACT', 'PHONE_EXACT', 'NAME_DOB', 'NO_RULE'][
           list_position([email_match, phone_match, name_match AND dob_match, true], true)
       ] AS match_rule,
       MAP {'EMAIL_EXACT': 100, 'PHONE_EXACT': 90, 'NAME_DOB': 80, 'NO_RULE': 0}[match_rule]
           AS match_score,
       'v1' AS match_rule_version,
       CASE match_score WHEN 100 THEN 'AUTO_MATCH' WHEN 0 THEN 'NO_MATCH' ELSE 'SUSPECT' END
           AS match_status,
       format('Matched on {} (email={}, phone={}, name={}, dob={})',
              match_rule, email_match, phone_match, name_match, dob_match) AS match_explanation
FROM combinations
