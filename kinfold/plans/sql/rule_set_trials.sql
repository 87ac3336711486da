WITH trials AS (SELECT DISTINCT rule_version FROM match_rule_sets),
graded AS (
    SELECT trials.rule_version, left_node, right_node,
           min(CASE WHEN weight >= auto_match_min THEN 1
                    WHEN weight >= suspect_min THEN 2 ELSE 3 END) AS grade
    FROM trials CROSS JOIN $scored_nodes
    LEFT JOIN match_rule_sets rules
      ON rules.rule_version = trials.rule_version AND rule_name = match_rule
    GROUP BY ALL),
records AS (
    SELECT DISTINCT rule_version || '/' || keyed.node AS node FROM trials, $keyed_records keyed),
links AS (
    SELECT rule_version || '/' || unnest([left_node, right_node]) AS node,
           rule_version || '/' || unnest([right_node, left_node]) AS neighbour
    FROM graded
    WHERE grade = 1),
sizes AS (
    SELECT split_part(entity_key, '/', 1) AS rule_version, count(*) AS size
    FROM $whole_entities
    GROUP BY entity_key)
SELECT rule_version, count(*) FILTER (grade = 1) AS auto_pairs,
       count(*) FILTER (grade = 2) AS suspect_pairs, count(*) FILTER (grade = 3) AS no_match_pairs,
       count(size) AS entity_count, ifnull(max(size), 0) AS largest_entity
FROM (FROM trials UNION ALL BY NAME FROM graded UNION ALL BY NAME FROM sizes)
GROUP BY rule_version
