WITH latest AS {{latest_index_encounter}},
o AS (
    SELECT DISTINCT site, obs_id, encounter_id, concept_id, value_coded, value_datetime
    FROM obs WHERE voided = 0 AND concept_id IN (21155, 23879, 23877)
), place AS (
    SELECT site, encounter_id, obs_id, value_coded FROM o
    WHERE concept_id = 21155 AND value_coded IN (21154, 6403)
), qualifying AS (
    SELECT l.* FROM latest l
    WHERE EXISTS (SELECT 1 FROM place WHERE place.site = l.site AND place.encounter_id = l.encounter_id)
), test_date AS (
    SELECT q.site, q.patient_id, max(o.value_datetime) AS data_testagem
    FROM qualifying q LEFT JOIN o ON o.site = q.site AND o.encounter_id = q.encounter_id AND o.concept_id = 23879
    GROUP BY q.site, q.patient_id
), pick AS (
    SELECT * FROM (
        SELECT q.*, row_number() OVER (PARTITION BY site, patient_id ORDER BY encounter_id DESC) AS rn
        FROM qualifying q) r WHERE rn = 1
), place_top AS (
    SELECT site, encounter_id, value_coded FROM (
        SELECT place.*, row_number() OVER (PARTITION BY site, encounter_id ORDER BY obs_id DESC) AS rn
        FROM place) r WHERE rn = 1
), origin_top AS (
    SELECT site, encounter_id, value_coded FROM (
        SELECT o.*, row_number() OVER (PARTITION BY site, encounter_id ORDER BY obs_id DESC) AS rn
        FROM o WHERE concept_id = 23877) r WHERE rn = 1
)
SELECT pick.site, pick.patient_id, pick.encounter_datetime AS data_aceita, test_date.data_testagem,
       CASE place_top.value_coded WHEN 21154 THEN 'Unidade Sanitária' WHEN 6403 THEN 'Comunidade' END AS local_teste,
       CASE origin_top.value_coded
           WHEN 1597 THEN 'UATS' WHEN 5271 THEN 'CPF' WHEN 23876 THEN 'Enf. Cirurgia'
           WHEN 23875 THEN 'Enf. Medicina' WHEN 23874 THEN 'Enf. Pediatria' WHEN 23873 THEN 'Triagem Adulto'
           WHEN 23872 THEN 'Triagem Banco de Socorro' WHEN 23871 THEN 'Banco de Socorro'
           WHEN 1926 THEN 'Banco de Sangue' WHEN 23868 THEN 'Estomatologia' WHEN 6303 THEN 'VBG'
           WHEN 23870 THEN 'Gabinete Médico' WHEN 1596 THEN 'Consulta Externa' WHEN 1987 THEN 'SAAJ'
           WHEN 23878 THEN 'CPP' WHEN 1978 THEN 'CPN' WHEN 1872 THEN 'CCR' WHEN 1414 THEN 'PNCTL'
           WHEN 23869 THEN 'Maternidade' WHEN 6423 THEN 'CCS' WHEN 6142 THEN 'APSS-PP' END AS indexOrigemCi
FROM pick
JOIN test_date USING (site, patient_id)
LEFT JOIN place_top USING (site, encounter_id)
LEFT JOIN origin_top USING (site, encounter_id)
