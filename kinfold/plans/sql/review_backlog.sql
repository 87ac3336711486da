WITH arrivals AS (SELECT node, min(ingestion_ts) AS ts FROM $keyed_records GROUP BY node),
items AS (
    SELECT match_rule, greatest(l.ts, r.ts) AS opened_ts,
           CASE WHEN status <> 'OPEN' THEN greatest(decided_ts, opened_ts) END AS closed_ts,
           date_trunc('week', opened_ts)::DATE AS opened_in,
           date_trunc('week', closed_ts)::DATE AS closed_in
    FROM $review_suspects
    JOIN arrivals l ON l.node = left_source_system || ':' || left_source_record_id
    JOIN arrivals r ON r.node = right_source_system || ':' || right_source_record_id),
weeks AS (SELECT DISTINCT match_rule, unnest([opened_in, closed_in]) AS week_start FROM items)
SELECT match_rule, week_start,
       count(*) FILTER (opened_in = week_start) AS opened,
       count(*) FILTER (closed_in = week_start) AS closed,
       count(*) FILTER (closed_in IS NULL OR closed_in > week_start) AS backlog,
       avg(epoch(closed_ts - opened_ts) / 86400) FILTER (closed_in = week_start)
           AS mean_days_to_close
FROM weeks JOIN items USING (match_rule)
WHERE opened_in <= week_start
GROUP BY ALL
