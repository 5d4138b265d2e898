WITH forms AS (
    SELECT DISTINCT e.site, e.patient_id, e.encounter_id, e.encounter_datetime
    FROM encounter e
    JOIN site_meta ft ON ft.kind = 'encounter_type' AND ft.site = e.site AND ft.ref_id = e.encounter_type
                     AND ft.value = '4f215536-f90d-4e0c-81e1-074047eecd68'
    JOIN {{default_location}} loc ON loc.site = e.site AND loc.location_id = e.location_id
    WHERE e.voided = 0 AND CAST(e.encounter_datetime AS DATE) <= DATE '2024-12-31'
      AND EXISTS (SELECT 1 FROM patient p WHERE p.site = e.site AND p.patient_id = e.patient_id AND p.voided = 0)
), latest AS (
    SELECT site, patient_id, max(encounter_datetime) AS m FROM forms GROUP BY site, patient_id
)
SELECT f.site, f.patient_id, f.encounter_id, f.encounter_datetime
FROM forms f JOIN latest l ON f.site = l.site AND f.patient_id = l.patient_id AND f.encounter_datetime = l.m
