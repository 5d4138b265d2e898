WITH versions AS (
    SELECT *, NULL AS changed_at, NULL AS delivery FROM obs
    UNION ALL BY NAME
    SELECT * FROM obs_change
)
SELECT obs_id, site, person_id, concept_id, encounter_id, obs_datetime, value_coded, value_numeric, value_text,
       value_datetime, obs_group_id, comments, location_id, date_created, voided
FROM versions
QUALIFY row_number() OVER (PARTITION BY site, obs_id ORDER BY changed_at DESC NULLS LAST, delivery DESC) = 1
