WITH o AS (SELECT DISTINCT site, obs_id, obs_datetime, date_created FROM obs WHERE voided = 0),
l AS (SELECT site, strftime(obs_datetime, '%Y%m') AS month,
             epoch_us(date_created) - epoch_us(obs_datetime) AS lag_us FROM o)
SELECT site, month, count(*) AS n_obs,
       count(CASE WHEN lag_us > 30 * 86400000000 THEN 1 END) AS n_late,
       CAST(floor(max(lag_us) / 86400000000.0) AS BIGINT) AS max_lag_days
FROM l GROUP BY site, month
