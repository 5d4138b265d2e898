WITH live AS (SELECT DISTINCT * FROM patient_identifier WHERE voided = 0),
top AS (SELECT site, patient_id, max(patient_identifier_id) AS patient_identifier_id FROM live GROUP BY site, patient_id)
SELECT top.site, top.patient_id, top.patient_identifier_id, live.identifier
FROM top JOIN live USING (site, patient_id, patient_identifier_id)
