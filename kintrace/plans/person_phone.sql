SELECT site, person_id, max(value) AS telefone, count(DISTINCT value) AS n_phones
FROM person_attribute
WHERE person_attribute_type_id = 9 AND voided = 0 AND value IS NOT NULL AND rtrim(value) <> ''
GROUP BY site, person_id
