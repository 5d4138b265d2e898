WITH o AS (
    SELECT DISTINCT site, obs_id, person_id, concept_id, obs_datetime, value_coded, value_numeric, value_text,
           value_datetime
    FROM obs WHERE voided = 0 AND CAST(obs_datetime AS DATE) <= DATE '2024-12-31'
), last_day AS (
    SELECT site, person_id, concept_id, max(CAST(obs_datetime AS DATE)) AS d
    FROM o GROUP BY site, person_id, concept_id
), on_day AS (
    SELECT o.*, last_day.d FROM o JOIN last_day USING (site, person_id, concept_id)
    WHERE CAST(o.obs_datetime AS DATE) = last_day.d
), day_stats AS (
    SELECT site, person_id, concept_id, max(obs_datetime) AS last_time, count(DISTINCT obs_id) AS n_on_day
    FROM on_day GROUP BY site, person_id, concept_id
), top AS (
    SELECT * FROM (
        SELECT on_day.*, row_number() OVER (PARTITION BY site, person_id, concept_id
                                            ORDER BY obs_datetime DESC, obs_id DESC) AS rn
        FROM on_day) ranked
    WHERE rn = 1
)
SELECT top.site, top.person_id, top.concept_id, top.d AS last_day, day_stats.last_time, top.value_coded,
       top.value_numeric, top.value_text, top.value_datetime, day_stats.n_on_day
FROM top JOIN day_stats USING (site, person_id, concept_id)
