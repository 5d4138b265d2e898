SELECT site, strftime(obs_datetime, '%Y%m') AS month, CAST(count(DISTINCT person_id) AS DOUBLE) AS est_persons
FROM obs
WHERE voided = 0 AND concept_id IN (23779, 23780) AND year(obs_datetime) IN (2023, 2024)
GROUP BY ALL
