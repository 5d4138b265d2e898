SELECT c.site, c.patient_id, c.conviventePersonId, c.relationship, c.relacionamentoComIndice,
       CASE WHEN c.site NOT IN (SELECT site FROM {{site_district}}) THEN 'no district'
            WHEN (c.site, c.patient_id) NOT IN (SELECT (site, person_id) FROM person)
              OR (c.site, c.conviventePersonId) NOT IN (SELECT (site, person_id) FROM person) THEN 'no person'
            WHEN (c.site, c.patient_id) NOT IN (SELECT (site, patient_id) FROM {{enrolled_index_patients}}) THEN 'not enrolled'
            WHEN b.hivTestResultId = 703 THEN 'baseline positive'
            WHEN b.hivTestResultId = 664 AND c.relationship <> 21 THEN 'baseline negative'
            WHEN e.site IS NULL THEN 'ages'
            WHEN r.us IS NULL THEN 'other link' END AS reason
FROM {{index_contacts}} c
LEFT JOIN {{contact_baseline_test}} b ON b.site = c.site AND b.person_id = c.conviventePersonId
LEFT JOIN {{eligible_contacts}} e
       ON e.site = c.site AND e.patient_id = c.patient_id AND e.conviventePersonId = c.conviventePersonId
      AND e.relationship = c.relationship AND e.relacionamentoComIndice IS NOT DISTINCT FROM c.relacionamentoComIndice
LEFT JOIN {{index_case_report}} r
       ON r.us = c.site AND r.patient_id = c.patient_id AND r.conviventePersonId = c.conviventePersonId
      AND r.relationship = c.relationship AND r.relacionamentoComIndice IS NOT DISTINCT FROM c.relacionamentoComIndice
