WITH pairs AS (SELECT DISTINCT site, patient_id, conviventePersonId FROM {{index_contacts}} k),
alloc AS {{index_allocation}},
reasons AS (
    SELECT DISTINCT site, person_id, CAST(obs_datetime AS DATE) AS d,
           CASE value_coded WHEN 1366 THEN 'Óbito' WHEN 2024 THEN 'Endereço errado' WHEN 2026 THEN 'Mudou de casa'
                            WHEN 2011 THEN 'Viajou' WHEN 2032 THEN 'Outros motivos' END AS label
    FROM obs WHERE voided = 0 AND value_coded IN (1366, 2024, 2026, 2011, 2032)
)
SELECT p.site, p.patient_id, p.conviventePersonId,
       string_agg(DISTINCT r.label, ',' ORDER BY r.label) AS notFoundReason
FROM pairs p
LEFT JOIN alloc a ON a.site = p.site AND a.person_id = p.patient_id
LEFT JOIN reasons r ON r.site = p.site AND r.person_id = p.conviventePersonId
                   AND r.d BETWEEN a.allocationDate AND DATE '2024-12-31'
GROUP BY p.site, p.patient_id, p.conviventePersonId
