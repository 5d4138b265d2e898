SELECT site, person_id, allocationDate,
       strftime(CASE WHEN day(allocationDate) >= 21 THEN allocationDate + INTERVAL 30 DAY ELSE allocationDate END,
                '%Y%m') AS periodo_alocacao
FROM {{index_allocation}} a
