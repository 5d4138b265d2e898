SELECT table_name, site, rows_read, rows_distinct, coalesce(rows_live, 0) AS rows_live FROM (
SELECT 'obs' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM obs GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM obs) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM obs WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'encounter' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM encounter GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM encounter) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM encounter WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'person' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM person GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM person) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM person WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'patient' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM patient GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM patient) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM patient WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'person_name' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM person_name GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM person_name) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM person_name WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'patient_identifier' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM patient_identifier GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM patient_identifier) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM patient_identifier WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'person_address' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM person_address GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM person_address) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM person_address WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'person_attribute' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM person_attribute GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM person_attribute) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM person_attribute WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'relationship' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM relationship GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM relationship) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM relationship WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'cohort_member' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM cohort_member GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM cohort_member) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM cohort_member WHERE voided = 0) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'users' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM users GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM users) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM users WHERE TRUE) x GROUP BY site) l USING (site)
UNION ALL
SELECT 'site_meta' AS table_name, r.site, r.rows_read, d.rows_distinct, l.rows_live
FROM (SELECT site, count(*) AS rows_read FROM site_meta GROUP BY site) r
JOIN (SELECT site, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM site_meta) x GROUP BY site) d USING (site)
LEFT JOIN (SELECT site, count(*) AS rows_live FROM (SELECT DISTINCT * FROM site_meta WHERE TRUE) x GROUP BY site) l USING (site)
) counts
