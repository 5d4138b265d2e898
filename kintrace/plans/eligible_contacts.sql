WITH k AS {{index_contacts}},
ages AS {{person_age}},
base AS {{contact_baseline_test}},
rows AS (
    SELECT k.site, k.patient_id, k.conviventePersonId, k.relationship, k.relacionamentoComIndice,
           base.hivTestResultId, x.age AS personIndexAge, c.age AS personContactAge
    FROM k
    JOIN ages x ON x.site = k.site AND x.person_id = k.patient_id
    JOIN ages c ON c.site = k.site AND c.person_id = k.conviventePersonId
    LEFT JOIN base ON base.site = k.site AND base.person_id = k.conviventePersonId
)
SELECT * FROM rows
WHERE (relationship IN (3, 6, 12, 13, 14)
       AND (hivTestResultId IS NULL OR hivTestResultId IN (1067, 1066))
       AND ((personIndexAge < 15 AND personContactAge > 15)
            OR (personIndexAge > 15 AND (personContactAge < 15 OR personContactAge IS NULL))))
   OR (relationship IN (21, 9) AND (hivTestResultId IS NULL OR hivTestResultId IN (1067, 1066, 664)))
