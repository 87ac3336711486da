WITH records AS $keyed_records,
verdicts AS (
    SELECT unnest([left_node, right_node]) AS node, unnest([right_node, left_node]) AS neighbour,
           decision
    FROM $standing_reviews
    WHERE left_node IN (SELECT node FROM records) AND right_node IN (SELECT node FROM records)),
links AS (
    FROM $email_links
    EXCEPT SELECT node, neighbour FROM verdicts WHERE decision = 'REJECT'
    UNION SELECT node, neighbour FROM verdicts WHERE decision = 'APPROVE'),
members AS (FROM records JOIN $whole_entities USING (node))
FROM $golden_values
JOIN (
    SELECT golden_id, count(DISTINCT node) AS key_count,
           count(DISTINCT (node, neighbour)) FILTER (decision = 'APPROVE' AND node < neighbour)
               AS approved_links
    FROM members LEFT JOIN verdicts USING (node)
    GROUP BY ALL) USING (golden_id)
