WITH live AS (SELECT DISTINCT * FROM person_address WHERE voided = 0),
top AS (SELECT site, person_id, max(person_address_id) AS person_address_id FROM live GROUP BY site, person_id)
SELECT top.site, top.person_id, top.person_address_id,
       concat_ws('; ', live.address6, live.address5, live.address1) AS indexAddress
FROM top JOIN live USING (site, person_id, person_address_id)
