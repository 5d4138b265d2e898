WITH o AS (
    SELECT DISTINCT site, obs_id, person_id, obs_datetime, value_coded, value_text, value_datetime
    FROM obs WHERE voided = 0 AND concept_id = 23781 AND CAST(obs_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), last_day AS (
    SELECT site, person_id, max(CAST(obs_datetime AS DATE)) AS d FROM o GROUP BY site, person_id
), on_day AS (
    SELECT o.*, last_day.d FROM o JOIN last_day USING (site, person_id) WHERE CAST(o.obs_datetime AS DATE) = last_day.d
), last_time AS (
    SELECT site, person_id, max(obs_datetime) AS t FROM on_day GROUP BY site, person_id
), top AS (
    SELECT * FROM (
        SELECT on_day.*, row_number() OVER (PARTITION BY site, person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rn
        FROM on_day) ranked
    WHERE rn = 1
)
SELECT top.site, top.person_id, top.value_text AS nidContact
FROM top JOIN last_time USING (site, person_id)
