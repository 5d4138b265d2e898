SELECT DISTINCT a.site, a.obs_id, a.person_id, a.obs_datetime
FROM obs a
WHERE a.concept_id = 1912 AND a.voided = 0
  AND NOT EXISTS (SELECT 1 FROM obs c WHERE c.site = a.site AND c.obs_group_id = a.obs_id)
