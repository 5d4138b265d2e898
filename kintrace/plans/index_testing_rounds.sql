WITH starts AS (
    SELECT DISTINCT e.site, e.patient_id, CAST(e.encounter_datetime AS DATE) AS start_day
    FROM encounter e
    JOIN {{default_location}} l ON l.site = e.site AND l.location_id = e.location_id
    JOIN site_meta m ON m.site = e.site AND m.kind = 'encounter_type' AND m.ref_id = e.encounter_type
                    AND m.value = '4f215536-f90d-4e0c-81e1-074047eecd68'
    WHERE e.voided = 0 AND CAST(e.encounter_datetime AS DATE) <= DATE '2024-12-31'
      AND EXISTS (SELECT 1 FROM patient p WHERE p.site = e.site AND p.patient_id = e.patient_id AND p.voided = 0)
), rounds AS (
    SELECT s.*, coalesce((SELECT min(n.start_day) - 1 FROM starts n
                          WHERE n.site = s.site AND n.patient_id = s.patient_id AND n.start_day > s.start_day), DATE '2024-12-31') AS end_day
    FROM starts s
), links AS (
    SELECT site, person_a AS patient_id, person_b AS person_id FROM relationship WHERE relationship IN (3, 6, 12, 13, 14, 21)
    UNION
    SELECT site, person_b, person_a FROM relationship WHERE relationship IN (3, 6, 12, 13, 14, 21)
)
SELECT r.site, r.patient_id, r.start_day, CAST(r.end_day AS DATE) AS end_day, count(DISTINCT l.person_id) AS n_contacts,
       count(DISTINCT CASE WHEN o.concept_id IN (23779, 23780) AND o.value_coded IN (703, 664, 1067) THEN l.person_id END) AS n_tested,
       count(DISTINCT CASE WHEN o.concept_id IN (23779, 23780) AND o.value_coded = 703 THEN l.person_id END) AS n_positive,
       count(DISTINCT CASE WHEN o.value_coded IN (1366, 2024, 2026, 2011, 2032) THEN l.person_id END) AS n_not_found
FROM rounds r
LEFT JOIN links l ON l.site = r.site AND l.patient_id = r.patient_id
LEFT JOIN obs o ON o.site = l.site AND o.person_id = l.person_id AND o.voided = 0
               AND CAST(o.obs_datetime AS DATE) BETWEEN r.start_day AND r.end_day
GROUP BY ALL
