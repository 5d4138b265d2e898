WITH tests AS (
    SELECT DISTINCT site, obs_id, month(obs_datetime) AS m,
           greatest((year(date_created) - 2024) * 12 + month(date_created) - month(obs_datetime), 0) AS delay
    FROM obs
    WHERE voided = 0 AND concept_id IN (23779, 23780) AND value_coded IN (703, 664, 1067) AND year(obs_datetime) = 2024
), growth AS (
    SELECT d, coalesce(count(CASE WHEN delay <= d THEN 1 END) / nullif(count(CASE WHEN delay <= d - 1 THEN 1 END), 0), 1) AS g
    FROM range(1, 12) r(d) LEFT JOIN tests ON m <= 12 - d
    GROUP BY d
)
SELECT site, '2024' || lpad(m::VARCHAR, 2, '0') AS month, count(CASE WHEN m + delay <= 12 THEN 1 END) AS n_known,
       count(CASE WHEN m + delay <= 12 THEN 1 END) * coalesce((SELECT product(g) FROM growth WHERE d > 12 - m), 1) AS n_expected,
       count(*) AS n_final
FROM tests GROUP BY site, m
