SELECT 'obs' AS table_name, 'person_id' AS column_name, s.site,
       count(x.person_id) AS n_checked,
       count(CASE WHEN x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM obs) s LEFT JOIN (SELECT DISTINCT * FROM obs) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'person_name' AS table_name, 'person_id' AS column_name, s.site,
       count(x.person_id) AS n_checked,
       count(CASE WHEN x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM person_name) s LEFT JOIN (SELECT DISTINCT * FROM person_name) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'person_address' AS table_name, 'person_id' AS column_name, s.site,
       count(x.person_id) AS n_checked,
       count(CASE WHEN x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM person_address) s LEFT JOIN (SELECT DISTINCT * FROM person_address) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'person_attribute' AS table_name, 'person_id' AS column_name, s.site,
       count(x.person_id) AS n_checked,
       count(CASE WHEN x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM person_attribute) s LEFT JOIN (SELECT DISTINCT * FROM person_attribute) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'relationship' AS table_name, 'person_a' AS column_name, s.site,
       count(x.person_a) AS n_checked,
       count(CASE WHEN x.person_a IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_a) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM relationship) s LEFT JOIN (SELECT DISTINCT * FROM relationship) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'relationship' AS table_name, 'person_b' AS column_name, s.site,
       count(x.person_b) AS n_checked,
       count(CASE WHEN x.person_b IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_b) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM relationship) s LEFT JOIN (SELECT DISTINCT * FROM relationship) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'users' AS table_name, 'person_id' AS column_name, s.site,
       count(x.person_id) AS n_checked,
       count(CASE WHEN x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.site = x.site AND y.person_id = x.person_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM users) s LEFT JOIN (SELECT DISTINCT * FROM users) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'obs' AS table_name, 'encounter_id' AS column_name, s.site,
       count(x.encounter_id) AS n_checked,
       count(CASE WHEN x.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounter y WHERE y.site = x.site AND y.encounter_id = x.encounter_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM obs) s LEFT JOIN (SELECT DISTINCT * FROM obs) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'obs' AS table_name, 'obs_group_id' AS column_name, s.site,
       count(x.obs_group_id) AS n_checked,
       count(CASE WHEN x.obs_group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM obs y WHERE y.site = x.site AND y.obs_id = x.obs_group_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM obs) s LEFT JOIN (SELECT DISTINCT * FROM obs) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'encounter' AS table_name, 'patient_id' AS column_name, s.site,
       count(x.patient_id) AS n_checked,
       count(CASE WHEN x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient y WHERE y.site = x.site AND y.patient_id = x.patient_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM encounter) s LEFT JOIN (SELECT DISTINCT * FROM encounter) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'cohort_member' AS table_name, 'patient_id' AS column_name, s.site,
       count(x.patient_id) AS n_checked,
       count(CASE WHEN x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient y WHERE y.site = x.site AND y.patient_id = x.patient_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM cohort_member) s LEFT JOIN (SELECT DISTINCT * FROM cohort_member) x ON x.site = s.site
GROUP BY s.site
UNION ALL
SELECT 'patient_identifier' AS table_name, 'patient_id' AS column_name, s.site,
       count(x.patient_id) AS n_checked,
       count(CASE WHEN x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient y WHERE y.site = x.site AND y.patient_id = x.patient_id) THEN 1 END) AS n_dangling
FROM (SELECT DISTINCT site FROM patient_identifier) s LEFT JOIN (SELECT DISTINCT * FROM patient_identifier) x ON x.site = s.site
GROUP BY s.site
