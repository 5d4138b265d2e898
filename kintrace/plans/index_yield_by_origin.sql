WITH c AS (
  SELECT us AS site, patient_id, count(*) AS c, count(hivTestResultIdAfter) AS f,
         count(CASE WHEN hivTestResultIdAfter = 703 THEN 1 END) AS p
  FROM {{index_case_report}} r GROUP BY ALL),
i AS (SELECT site, patient_id, indexOrigemCi, local_teste FROM {{index_cases}} x)
SELECT i.site AS us, indexOrigemCi, local_teste, count(*) AS n_index, sum(coalesce(c, 0))::BIGINT AS n_contacts,
       sum(coalesce(f, 0))::BIGINT AS n_followup, sum(coalesce(p, 0))::BIGINT AS n_positive,
       CASE WHEN sum(coalesce(f, 0)) > 0 THEN sum(coalesce(p, 0)) / sum(coalesce(f, 0)) END AS positive_share
FROM i LEFT JOIN c USING (site, patient_id)
WHERE i.site IN (SELECT site FROM {{site_district}})
GROUP BY ALL
