SELECT site, min(name) AS distrito
FROM (SELECT DISTINCT site, name FROM site_meta WHERE kind = 'org_unit') units
GROUP BY site
HAVING count(*) = 1
