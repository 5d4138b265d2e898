SELECT site, least(person_a, person_b) AS person_low, greatest(person_a, person_b) AS person_high, relationship,
       count(*) AS n_stored,
       count(DISTINCT CASE WHEN voided = 0 THEN relationship_id END) AS n_live
FROM relationship
GROUP BY ALL
