SELECT site, strftime(data_aceita, '%Y%m') AS month, local_teste, indexOrigemCi, count(*) AS n_index
FROM {{index_cases}} cases
GROUP BY ALL
