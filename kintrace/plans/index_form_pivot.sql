WITH forms AS (
    SELECT DISTINCT e.site, e.encounter_id, e.patient_id, e.encounter_datetime
    FROM encounter e
    JOIN site_meta ft ON ft.kind = 'encounter_type' AND ft.site = e.site AND ft.ref_id = e.encounter_type
                     AND ft.value = '4f215536-f90d-4e0c-81e1-074047eecd68'
    WHERE e.voided = 0
), o AS (
    SELECT DISTINCT site, obs_id, encounter_id, concept_id, value_coded, value_datetime
    FROM obs WHERE voided = 0 AND concept_id IN (21155, 23879, 23877)
), place AS (
    SELECT site, encounter_id, value_coded FROM (
        SELECT o.*, row_number() OVER (PARTITION BY site, encounter_id ORDER BY obs_id DESC) AS rn
        FROM o WHERE concept_id = 21155) r WHERE rn = 1
), origin AS (
    SELECT site, encounter_id, value_coded FROM (
        SELECT o.*, row_number() OVER (PARTITION BY site, encounter_id ORDER BY obs_id DESC) AS rn
        FROM o WHERE concept_id = 23877) r WHERE rn = 1
), test_date AS (
    SELECT site, encounter_id, max(value_datetime) AS test_date FROM o WHERE concept_id = 23879
    GROUP BY site, encounter_id
)
SELECT forms.site, forms.encounter_id, forms.patient_id, forms.encounter_datetime,
       place.value_coded AS place_code, test_date.test_date, origin.value_coded AS origin_code
FROM forms
LEFT JOIN place USING (site, encounter_id)
LEFT JOIN test_date USING (site, encounter_id)
LEFT JOIN origin USING (site, encounter_id)
