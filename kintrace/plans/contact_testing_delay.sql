WITH r AS (
    SELECT us, periodo_alocacao, CAST(hivTestDateAfter - CAST(data_aceita AS DATE) AS BIGINT) AS delay
    FROM {{index_case_report}} rep
    WHERE hivTestDateAfter IS NOT NULL
)
SELECT us, periodo_alocacao, count(*) AS n_tested, avg(delay) AS mean_delay_days,
       max(delay) AS max_delay_days, count(CASE WHEN delay BETWEEN 0 AND 30 THEN 1 END) AS n_within_30_days
FROM r GROUP BY ALL
