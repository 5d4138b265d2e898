WITH RECURSIVE e AS (
    SELECT DISTINCT site, person_a AS a, person_b AS b FROM relationship WHERE voided = 0
    UNION
    SELECT DISTINCT site, person_b AS a, person_a AS b FROM relationship WHERE voided = 0
), reach(site, node, other) AS (
    SELECT site, a, a FROM e
    UNION
    SELECT reach.site, reach.node, e.b FROM reach JOIN e ON e.site = reach.site AND e.a = reach.other
), comp AS (
    SELECT site, node AS person_id, min(other) AS component_id FROM reach GROUP BY site, node
)
SELECT site, person_id, component_id, count(*) OVER (PARTITION BY site, component_id) AS component_size
FROM comp
