WITH r AS MATERIALIZED (
    SELECT row_number() OVER () AS n, distrito, us, periodo_alocacao, nullif(upper(trim(personContactGender, ' ')), '') AS gender,
           (floor(personContactAge / 10) * 10)::BIGINT AS age_from, testOferred, testAccepted, hivTestResult, hivTestResultAfter
    FROM {{index_case_report}} x
), one AS MATERIALIZED (
    SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY distrito, us, periodo_alocacao, gender, age_from) >= 5
), two AS MATERIALIZED (
    SELECT * REPLACE (NULL::VARCHAR AS us) FROM r WHERE n NOT IN (SELECT n FROM one)
    QUALIFY count(*) OVER (PARTITION BY distrito, periodo_alocacao, gender, age_from) >= 5
), three AS MATERIALIZED (
    SELECT * REPLACE (NULL::VARCHAR AS us, NULL::VARCHAR AS periodo_alocacao) FROM r
    WHERE n NOT IN (SELECT n FROM one UNION ALL SELECT n FROM two)
    QUALIFY count(*) OVER (PARTITION BY distrito, gender, age_from) >= 5
), four AS (
    SELECT * REPLACE (NULL::VARCHAR AS us, NULL::VARCHAR AS periodo_alocacao, NULL::VARCHAR AS gender) FROM r
    WHERE n NOT IN (SELECT n FROM one UNION ALL SELECT n FROM two UNION ALL SELECT n FROM three)
    QUALIFY count(*) OVER (PARTITION BY distrito, age_from) >= 5
)
SELECT * EXCLUDE (n) FROM (FROM one UNION ALL FROM two UNION ALL FROM three UNION ALL FROM four)
