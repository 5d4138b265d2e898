SELECT us, allocatedToUserName, periodo_alocacao, count(*) AS n_contacts,
       count(CASE WHEN testOferred = 'Sim' THEN 1 END) AS n_offered,
       count(CASE WHEN testAccepted = 'Sim' THEN 1 END) AS n_accepted,
       count(hivTestResultIdAfter) AS n_followup,
       count(CASE WHEN hivTestResultIdAfter = 703 THEN 1 END) AS n_positive,
       count(notFoundReason) AS n_not_found
FROM {{index_case_report}} r
GROUP BY ALL
