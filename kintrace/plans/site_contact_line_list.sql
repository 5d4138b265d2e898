WITH demo AS {{contact_demographics}},
elig AS {{eligible_contacts}},
k AS {{index_contacts}},
enrolled AS {{enrolled_index_patients}},
base AS {{contact_baseline_test}},
offered AS {{contact_test_offered}},
accepted AS {{contact_test_accepted}},
nid AS {{contact_identifier}},
fu AS {{contact_followup_test}},
reasons AS {{contact_not_found_reasons}},
referral AS {{contact_referral}},
alloc AS {{index_allocation}},
art AS {{index_art_start}},
rows AS (
    SELECT k.site, k.patient_id, k.data_aceita, k.data_testagem, k.local_teste, k.indexOrigemCi,
           k.conviventePersonId, k.relationship, k.relacionamentoComIndice,
           base.hivTestResultId, base.hivTestResult, base.hivTestDate,
           alloc.allocationDate, alloc.allocatedToUserName, alloc.allocatedToPersonName,
           offered.testOferred, offered.obsTesteOferedDate, accepted.testAccepted, accepted.obsTesteAcceptedDate,
           nid.nidContact, fu.hivTestResultIdAfter, coalesce(fu.hivTestResultAfter, '') AS hivTestResultAfter,
           fu.hivTestDateAfter, art.artStartDate, reasons.notFoundReason, referral.referredHFName,
           demo.personContactAge, demo.personContactName, demo.personIndexName, demo.personContactId,
           demo.personContactGender, demo.personIndexGender, demo.personIndexAge, demo.nidIndex,
           demo.indexAddress, demo.telefone
    FROM demo
    JOIN elig USING (site, patient_id, conviventePersonId, relationship, relacionamentoComIndice)
    JOIN k USING (site, patient_id, conviventePersonId, relationship, relacionamentoComIndice)
    LEFT JOIN base ON base.site = k.site AND base.person_id = k.conviventePersonId
    LEFT JOIN offered ON offered.site = k.site AND offered.person_id = k.conviventePersonId
    LEFT JOIN accepted ON accepted.site = k.site AND accepted.person_id = k.conviventePersonId
    LEFT JOIN nid ON nid.site = k.site AND nid.person_id = k.conviventePersonId
    LEFT JOIN fu ON fu.site = k.site AND fu.person_id = k.conviventePersonId
    LEFT JOIN reasons ON reasons.site = k.site AND reasons.patient_id = k.patient_id
                     AND reasons.conviventePersonId = k.conviventePersonId
    LEFT JOIN referral ON referral.site = k.site AND referral.person_id = k.conviventePersonId
    LEFT JOIN alloc ON alloc.site = k.site AND alloc.person_id = k.patient_id
    LEFT JOIN art ON art.site = k.site AND art.person_id = k.patient_id
    WHERE EXISTS (SELECT 1 FROM enrolled e WHERE e.site = k.site AND e.patient_id = k.patient_id)
)
SELECT * EXCLUDE (rn) FROM (
    SELECT rows.*, row_number() OVER (PARTITION BY site, conviventePersonId
        ORDER BY data_aceita DESC, patient_id ASC, relationship ASC, relacionamentoComIndice ASC,
                 telefone DESC NULLS LAST) AS rn
    FROM rows) ranked
WHERE rn = 1
