SELECT DISTINCT a.site, a.obs_id, u.user_id, u.username
FROM obs a
JOIN users u ON u.site = a.site AND lower(rtrim(u.system_id)) = lower(rtrim(a.value_text))
WHERE a.concept_id = 1912 AND a.voided = 0 AND a.value_text IS NOT NULL
