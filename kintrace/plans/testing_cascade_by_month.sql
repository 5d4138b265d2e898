WITH o AS (
    SELECT DISTINCT site, obs_id, person_id, concept_id, value_coded, strftime(obs_datetime, '%Y%m') AS month
    FROM obs WHERE voided = 0 AND year(obs_datetime) = 2024
), m AS (
    SELECT site, month,
           count(DISTINCT CASE WHEN concept_id = 165266 AND value_coded = 1065 THEN person_id END) AS offered,
           count(DISTINCT CASE WHEN concept_id = 165267 AND value_coded = 1065 THEN person_id END) AS accepted,
           count(DISTINCT CASE WHEN concept_id IN (23779, 23780) AND value_coded IN (703, 664, 1067)
                               THEN person_id END) AS tested,
           count(DISTINCT CASE WHEN concept_id IN (23779, 23780) AND value_coded = 703 THEN person_id END) AS positive
    FROM o GROUP BY site, month
)
SELECT * FROM m WHERE offered + accepted + tested + positive > 0
