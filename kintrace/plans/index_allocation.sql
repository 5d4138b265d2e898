WITH cand AS (
    SELECT DISTINCT site, obs_id, person_id, obs_datetime, value_text
    FROM obs
    WHERE concept_id = 1912 AND voided = 0 AND encounter_id IS NULL AND comments IS NULL
      AND CAST(obs_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), leaf AS (
    SELECT * FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM obs ch WHERE ch.site = c.site AND ch.obs_group_id = c.obs_id)
), last_day AS (
    SELECT site, person_id, max(CAST(obs_datetime AS DATE)) AS d FROM leaf GROUP BY site, person_id
), day_rows AS (
    SELECT cand.*, last_day.d FROM cand JOIN last_day USING (site, person_id)
    WHERE CAST(cand.obs_datetime AS DATE) = last_day.d
), named AS (
    SELECT r.site, r.person_id, r.d, r.obs_datetime, r.obs_id, u.username, n.voided AS name_voided,
           n.person_name_id, n.given_name, n.middle_name, n.family_name
    FROM day_rows r
    JOIN (SELECT DISTINCT * FROM users) u
      ON u.site = r.site AND lower(rtrim(u.system_id)) = lower(rtrim(r.value_text))
    JOIN (SELECT DISTINCT * FROM person_name) n ON n.site = u.site AND n.person_id = u.person_id
), top AS (
    SELECT * FROM (
        SELECT named.*, row_number() OVER (PARTITION BY site, person_id
            ORDER BY obs_datetime DESC, obs_id DESC, username ASC NULLS LAST, name_voided ASC,
                     person_name_id DESC) AS rn
        FROM named) ranked
    WHERE rn = 1
)
SELECT site, person_id, d AS allocationDate, username AS allocatedToUserName,
       coalesce(given_name, '') || ' ' || coalesce(middle_name, '') || ' ' || coalesce(family_name, '')
           AS allocatedToPersonName
FROM top
