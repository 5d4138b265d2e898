WITH cases AS {{index_cases}},
r AS (
    SELECT DISTINCT r.site, r.person_a, r.person_b, r.relationship, t.value AS a_is_to_b, t.value_b AS b_is_to_a
    FROM relationship r
    JOIN site_meta t ON t.kind = 'relationship_type' AND t.site = r.site AND t.ref_id = r.relationship
    WHERE r.relationship IN (3, 6, 12, 13, 14, 21)
), links AS (
    SELECT site, person_b AS patient_id, person_a AS conviventePersonId, relationship,
           a_is_to_b AS relacionamentoComIndice FROM r
    UNION
    SELECT site, person_a AS patient_id, person_b AS conviventePersonId, relationship,
           b_is_to_a AS relacionamentoComIndice FROM r
)
SELECT cases.site, cases.patient_id, cases.data_aceita, cases.data_testagem, cases.local_teste,
       cases.indexOrigemCi, links.conviventePersonId, links.relationship, links.relacionamentoComIndice
FROM cases JOIN links USING (site, patient_id)
