SELECT site, patient_id, max(encounter_datetime) AS last_visit, count(DISTINCT encounter_id) AS n_visits
FROM encounter WHERE voided = 0
GROUP BY site, patient_id
