WITH live AS (SELECT DISTINCT * FROM person_name WHERE voided = 0),
top AS (SELECT site, person_id, max(person_name_id) AS person_name_id FROM live GROUP BY site, person_id)
SELECT top.site, top.person_id, top.person_name_id,
       coalesce(live.given_name, '') || ' ' || coalesce(live.middle_name, '') || ' ' || coalesce(live.family_name, '')
           AS full_name
FROM top JOIN live USING (site, person_id, person_name_id)
