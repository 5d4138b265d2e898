WITH setting AS (
    SELECT DISTINCT site, lower(rtrim(value)) AS wanted
    FROM site_meta WHERE kind = 'global_property' AND name = 'default_location'
), loc AS (
    SELECT site, ref_id AS location_id, lower(rtrim(name)) AS loc_name
    FROM site_meta WHERE kind = 'location'
)
SELECT loc.site, min(loc.location_id) AS location_id
FROM loc JOIN setting ON loc.site = setting.site AND loc.loc_name = setting.wanted
GROUP BY loc.site
