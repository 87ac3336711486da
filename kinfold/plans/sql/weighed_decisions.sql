-- Each steward decision about the relation "records", and the flaw that voids it, if any.
WITH made AS (
    SELECT request_type AS decision_type, request_id AS decision_id, requested_ts AS made_ts,
           system_a || ':' || record_id_a AS a,
           if(request_type = 'MERGE', system_b || ':' || record_id_b, NULL) AS b
    FROM steward_requests
    WHERE request_type IN ('MERGE', 'DETACH')
    UNION ALL
    SELECT decision, review_id, decided_ts,
           system_a || ':' || record_id_a, system_b || ':' || record_id_b
    FROM $standing_reviews
    WHERE decision IN ('APPROVE', 'REJECT'))
SELECT *, CASE
    WHEN (a IN (SELECT node FROM records) AND (decision_type = 'DETACH'
          OR a <> b AND b IN (SELECT node FROM records))) IS NOT TRUE THEN 'INVALID'
    WHEN decision_type = 'MERGE'
         AND decision_id NOT IN (SELECT request_id FROM $unrevoked_merges) THEN 'REVOKED'
    WHEN decision_type IN ('MERGE', 'APPROVE') AND EXISTS (
        FROM made later
        WHERE later.made_ts >= own.made_ts AND later.a IN (own.a, own.b)
          AND (later.decision_type = 'DETACH' OR later.decision_type = 'REJECT'
               AND later.b IN (own.a, own.b) AND later.a <> later.b)) THEN 'OVERRULED'
END AS flaw
FROM made own
