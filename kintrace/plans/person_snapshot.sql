WITH people AS (SELECT DISTINCT site, person_id, gender FROM person)
SELECT people.site, people.person_id, people.gender, age.age,
       coalesce(name.full_name, '  ') AS full_name, ident.identifier, addr.indexAddress AS address, phone.telefone
FROM people
JOIN {{person_age}} age USING (site, person_id)
LEFT JOIN {{current_person_name}} name USING (site, person_id)
LEFT JOIN {{current_patient_identifier}} ident ON ident.site = people.site AND ident.patient_id = people.person_id
LEFT JOIN {{current_person_address}} addr USING (site, person_id)
LEFT JOIN {{person_phone}} phone USING (site, person_id)
