WITH rows AS (
    SELECT l.*, d.distrito
    FROM {{site_contact_line_list}} l
    JOIN {{site_district}} d USING (site)
    JOIN {{default_location}} loc USING (site)
)
SELECT row_number() OVER (ORDER BY site, conviventePersonId) AS id,
       patient_id, data_aceita, data_testagem, local_teste, indexOrigemCi, conviventePersonId, relationship,
       relacionamentoComIndice, hivTestResultId, hivTestResult, hivTestDate, allocationDate, allocatedToUserName,
       allocatedToPersonName, testOferred, obsTesteOferedDate, testAccepted, obsTesteAcceptedDate, nidContact,
       hivTestResultIdAfter, hivTestResultAfter, hivTestDateAfter, artStartDate, notFoundReason, referredHFName,
       personContactAge, personContactName, personIndexName, personContactId, personContactGender,
       personIndexGender, personIndexAge, nidIndex, indexAddress, telefone, site AS us,
       strftime(CASE WHEN day(allocationDate) >= 21 THEN allocationDate + INTERVAL 30 DAY ELSE allocationDate END,
                '%Y%m') AS periodo_alocacao,
       CAST(NULL AS TIMESTAMPTZ) AS sync_date, distrito
FROM rows
