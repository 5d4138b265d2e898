SELECT DISTINCT a.site, a.obs_id, a.person_id, a.obs_datetime, a.value_text
FROM obs a
WHERE a.concept_id = 1912 AND a.voided = 0
  AND CAST(a.obs_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND (a.value_text IS NULL OR NOT EXISTS (
        SELECT 1 FROM users u WHERE u.site = a.site AND lower(rtrim(u.system_id)) = lower(rtrim(a.value_text))))
