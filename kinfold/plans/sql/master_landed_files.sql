WITH records AS $delivered_records,
links AS $email_links,
members AS (FROM records JOIN $nearby_entities USING (node))
FROM $golden_values
JOIN (
    SELECT golden_id, count(DISTINCT node) AS key_count, count(*) AS row_count,
           count(line_no) AS landed_rows
    FROM members
    GROUP BY ALL) USING (golden_id)
