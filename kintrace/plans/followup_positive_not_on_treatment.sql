SELECT l.site, l.conviventePersonId, l.patient_id, l.hivTestDateAfter
FROM {{site_contact_line_list}} l
WHERE l.hivTestResultIdAfter = 703
  AND NOT EXISTS (SELECT 1 FROM obs o WHERE o.site = l.site AND o.person_id = l.conviventePersonId
                  AND o.concept_id = 1190 AND o.voided = 0 AND CAST(o.obs_datetime AS DATE) <= DATE '2024-12-31')
