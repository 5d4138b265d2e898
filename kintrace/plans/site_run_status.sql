WITH s AS (SELECT DISTINCT site FROM site_meta),
loc AS {{default_location}},
dist AS {{site_district}},
n AS (SELECT site, count(*) AS n FROM {{site_contact_line_list}} l GROUP BY site),
checks AS (
    SELECT s.site,
           CASE WHEN loc.site IS NULL THEN 'no default location'
                WHEN dist.site IS NULL THEN 'no district'
                WHEN coalesce(n.n, 0) = 0 THEN 'no rows' END AS reason,
           coalesce(n.n, 0) AS n
    FROM s LEFT JOIN loc USING (site) LEFT JOIN dist USING (site) LEFT JOIN n USING (site)
)
SELECT site,
       CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'no rows' THEN 'empty' ELSE 'skipped' END AS status,
       reason,
       CASE WHEN reason IN ('no default location', 'no district') THEN 0 ELSE n END AS n_rows
FROM checks
