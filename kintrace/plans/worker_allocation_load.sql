SELECT site, allocatedToUserName, periodo_alocacao, count(DISTINCT person_id) AS n_patients
FROM (
    SELECT a.site, a.person_id, a.allocatedToUserName, p.periodo_alocacao
    FROM {{index_allocation}} a JOIN {{allocation_reporting_period}} p USING (site, person_id)
) rows
GROUP BY ALL
