WITH positive AS (
    SELECT DISTINCT site, person_id FROM obs_change WHERE voided = 0 AND concept_id IN (23779, 23780) AND value_coded = 703
    EXCEPT SELECT site, person_id FROM obs WHERE voided = 0 AND concept_id IN (23779, 23780) AND value_coded = 703
)
SELECT DISTINCT c.site, c.patient_id, c.conviventePersonId, a.allocatedToUserName
FROM {{index_contacts}} c
JOIN positive p ON p.site = c.site AND p.person_id = c.conviventePersonId
LEFT JOIN {{index_allocation}} a ON a.site = c.site AND a.person_id = c.patient_id
