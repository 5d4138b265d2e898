WITH o AS (
    SELECT DISTINCT site, obs_id, person_id, obs_datetime, value_coded
    FROM obs
    WHERE voided = 0 AND concept_id IN (23779, 23780) AND value_coded IN (703, 664, 1067)
      AND CAST(obs_datetime AS DATE) <= DATE '2024-12-31'
), counts AS (
    SELECT site, person_id, CAST(obs_datetime AS DATE) AS test_day, count(DISTINCT obs_id) AS n_results
    FROM o GROUP BY ALL
), top AS (
    SELECT * FROM (
        SELECT o.*, CAST(obs_datetime AS DATE) AS test_day,
               row_number() OVER (PARTITION BY site, person_id, CAST(obs_datetime AS DATE)
                                  ORDER BY obs_datetime DESC, obs_id DESC) AS rn
        FROM o) ranked
    WHERE rn = 1
)
SELECT top.site, top.person_id, top.test_day, top.value_coded AS result, counts.n_results,
       top.test_day < DATE '2024-01-01' AS is_baseline
FROM top JOIN counts USING (site, person_id, test_day)
