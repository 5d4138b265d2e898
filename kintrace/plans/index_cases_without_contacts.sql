SELECT c.site, c.patient_id, c.data_aceita
FROM {{index_cases}} c
WHERE NOT EXISTS (SELECT 1 FROM {{index_contacts}} k WHERE k.site = c.site AND k.patient_id = c.patient_id)
