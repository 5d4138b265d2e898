WITH k AS {{index_contacts}},
people AS (SELECT DISTINCT p.site, p.person_id, p.gender, a.age FROM person p JOIN {{person_age}} a USING (site, person_id)),
names AS {{current_person_name}},
phones AS (
    SELECT DISTINCT site, person_id, value AS telefone FROM person_attribute
    WHERE person_attribute_type_id = 9 AND voided = 0 AND value IS NOT NULL AND rtrim(value) <> ''
)
SELECT k.site, k.patient_id, k.conviventePersonId, k.relationship, k.relacionamentoComIndice,
       c.age AS personContactAge, coalesce(cn.full_name, '  ') AS personContactName,
       coalesce(xn.full_name, '  ') AS personIndexName, k.conviventePersonId AS personContactId,
       c.gender AS personContactGender, x.gender AS personIndexGender, x.age AS personIndexAge,
       ident.identifier AS nidIndex, addr.indexAddress, ph.telefone
FROM k
JOIN people x ON x.site = k.site AND x.person_id = k.patient_id
JOIN people c ON c.site = k.site AND c.person_id = k.conviventePersonId
LEFT JOIN names xn ON xn.site = k.site AND xn.person_id = k.patient_id
LEFT JOIN names cn ON cn.site = k.site AND cn.person_id = k.conviventePersonId
LEFT JOIN {{current_patient_identifier}} ident ON ident.site = k.site AND ident.patient_id = k.patient_id
LEFT JOIN {{current_person_address}} addr ON addr.site = k.site AND addr.person_id = k.patient_id
LEFT JOIN phones ph ON ph.site = k.site AND ph.person_id = k.patient_id
