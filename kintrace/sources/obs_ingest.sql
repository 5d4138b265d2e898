SELECT DISTINCT obs_id, site, person_id, concept_id, encounter_id, obs_datetime, value_coded, value_numeric,
       value_text, value_datetime, obs_group_id, comments, location_id, date_created, voided
FROM obs
