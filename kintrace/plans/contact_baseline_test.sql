WITH o AS (
    SELECT DISTINCT site, obs_id, person_id, obs_datetime, value_coded
    FROM obs
    WHERE voided = 0 AND concept_id IN (23779, 23780) AND CAST(obs_datetime AS DATE) < DATE '2024-01-01'
), last_day AS (
    SELECT site, person_id, max(CAST(obs_datetime AS DATE)) AS d FROM o GROUP BY site, person_id
), valid_on_day AS (
    SELECT o.*, last_day.d FROM o JOIN last_day USING (site, person_id)
    WHERE CAST(o.obs_datetime AS DATE) = last_day.d AND o.value_coded IN (703, 664, 1067)
), top AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY site, person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rn
        FROM valid_on_day v) ranked
    WHERE rn = 1
)
SELECT site, person_id, value_coded AS hivTestResultId,
       CASE value_coded WHEN 703 THEN 'Positivo' WHEN 664 THEN 'Negativo' WHEN 1067 THEN 'Desconhecido'
                        WHEN 1065 THEN 'Sim' WHEN 1066 THEN 'Não' END AS hivTestResult,
       d AS hivTestDate
FROM top
