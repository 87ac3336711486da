-- Both directions of every email link between the nodes of the relation "records".
SELECT DISTINCT a.node, b.node AS neighbour
FROM records a JOIN records b ON a.email = b.email AND a.source_system <> b.source_system
