WITH o AS (SELECT DISTINCT site, obs_id, concept_id, person_id, voided, obs_datetime FROM obs)
SELECT site, concept_id, strftime(obs_datetime, '%Y%m') AS month,
       count(CASE WHEN voided = 0 THEN 1 END) AS n_live,
       count(CASE WHEN voided = 1 THEN 1 END) AS n_voided,
       count(DISTINCT CASE WHEN voided = 0 THEN person_id END) AS n_persons
FROM o GROUP BY ALL
HAVING count(CASE WHEN voided = 0 THEN 1 END) + count(CASE WHEN voided = 1 THEN 1 END) > 0
