WITH cases AS {{index_cases}},
direct AS (SELECT DISTINCT site, patient_id, conviventePersonId FROM {{index_contacts}} k),
e AS (
    SELECT DISTINCT site, person_a AS a, person_b AS b FROM relationship WHERE relationship IN (3, 6, 12, 13, 14, 21)
    UNION
    SELECT DISTINCT site, person_b AS a, person_a AS b FROM relationship WHERE relationship IN (3, 6, 12, 13, 14, 21)
), walks AS (
    SELECT cases.site, cases.patient_id, e1.b AS via, e2.b AS person_id
    FROM cases
    JOIN e e1 ON e1.site = cases.site AND e1.a = cases.patient_id
    JOIN e e2 ON e2.site = e1.site AND e2.a = e1.b
)
SELECT w.site, w.patient_id, w.person_id, count(DISTINCT w.via) AS via_count
FROM walks w
WHERE w.person_id <> w.patient_id
  AND NOT EXISTS (SELECT 1 FROM direct d WHERE d.site = w.site AND d.patient_id = w.patient_id
                                          AND d.conviventePersonId = w.person_id)
GROUP BY ALL
