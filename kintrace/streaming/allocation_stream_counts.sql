WITH a AS (SELECT DISTINCT site, obs_id, CAST(obs_datetime AS DATE) AS d FROM obs WHERE concept_id = 1912 AND voided = 0)
SELECT site, strftime(CASE WHEN day(d) >= 21 THEN d + INTERVAL 30 DAY ELSE d END, '%Y%m') AS periodo_alocacao,
       count(*) AS n_allocations
FROM a GROUP BY ALL
