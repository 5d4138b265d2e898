WITH cases AS {{index_cases}},
contacts AS (SELECT DISTINCT site, patient_id, conviventePersonId FROM {{index_contacts}} k),
fu AS {{contact_followup_test}}
SELECT cases.site, cases.patient_id,
       count(contacts.conviventePersonId) AS n_contacts,
       count(fu.person_id) AS n_followup,
       count(CASE WHEN fu.hivTestResultIdAfter = 703 THEN 1 END) AS n_positive
FROM cases
LEFT JOIN contacts USING (site, patient_id)
LEFT JOIN fu ON fu.site = contacts.site AND fu.person_id = contacts.conviventePersonId
GROUP BY cases.site, cases.patient_id
