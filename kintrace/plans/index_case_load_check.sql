WITH r AS MATERIALIZED (SELECT * FROM {{index_case_report}} x)
SELECT 'local_teste' AS column_name, 255::BIGINT AS size_limit, max(length(local_teste))::BIGINT AS largest, count(CASE WHEN length(local_teste) > 255 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'indexOrigemCi' AS column_name, 255::BIGINT AS size_limit, max(length(indexOrigemCi))::BIGINT AS largest, count(CASE WHEN length(indexOrigemCi) > 255 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'allocatedToUserName' AS column_name, 255::BIGINT AS size_limit, max(length(allocatedToUserName))::BIGINT AS largest, count(CASE WHEN length(allocatedToUserName) > 255 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'us' AS column_name, 255::BIGINT AS size_limit, max(length(us))::BIGINT AS largest, count(CASE WHEN length(us) > 255 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'periodo_alocacao' AS column_name, 255::BIGINT AS size_limit, max(length(periodo_alocacao))::BIGINT AS largest, count(CASE WHEN length(periodo_alocacao) > 255 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'distrito' AS column_name, 255::BIGINT AS size_limit, max(length(distrito))::BIGINT AS largest, count(CASE WHEN length(distrito) > 255 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'notFoundReason' AS column_name, 256::BIGINT AS size_limit, max(length(notFoundReason))::BIGINT AS largest, count(CASE WHEN length(notFoundReason) > 256 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'allocatedToPersonName' AS column_name, 152::BIGINT AS size_limit, max(length(allocatedToPersonName))::BIGINT AS largest, count(CASE WHEN length(allocatedToPersonName) > 152 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'personContactName' AS column_name, 152::BIGINT AS size_limit, max(length(personContactName))::BIGINT AS largest, count(CASE WHEN length(personContactName) > 152 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'personIndexName' AS column_name, 152::BIGINT AS size_limit, max(length(personIndexName))::BIGINT AS largest, count(CASE WHEN length(personIndexName) > 152 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'hivTestResultAfter' AS column_name, 125::BIGINT AS size_limit, max(length(hivTestResultAfter))::BIGINT AS largest, count(CASE WHEN length(hivTestResultAfter) > 125 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'relacionamentoComIndice' AS column_name, 50::BIGINT AS size_limit, max(length(relacionamentoComIndice))::BIGINT AS largest, count(CASE WHEN length(relacionamentoComIndice) > 50 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'hivTestResult' AS column_name, 50::BIGINT AS size_limit, max(length(hivTestResult))::BIGINT AS largest, count(CASE WHEN length(hivTestResult) > 50 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'personContactGender' AS column_name, 50::BIGINT AS size_limit, max(length(personContactGender))::BIGINT AS largest, count(CASE WHEN length(personContactGender) > 50 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'personIndexGender' AS column_name, 50::BIGINT AS size_limit, max(length(personIndexGender))::BIGINT AS largest, count(CASE WHEN length(personIndexGender) > 50 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'nidIndex' AS column_name, 50::BIGINT AS size_limit, max(length(nidIndex))::BIGINT AS largest, count(CASE WHEN length(nidIndex) > 50 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'telefone' AS column_name, 50::BIGINT AS size_limit, max(length(telefone))::BIGINT AS largest, count(CASE WHEN length(telefone) > 50 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'testOferred' AS column_name, 3::BIGINT AS size_limit, max(length(testOferred))::BIGINT AS largest, count(CASE WHEN length(testOferred) > 3 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'testAccepted' AS column_name, 3::BIGINT AS size_limit, max(length(testAccepted))::BIGINT AS largest, count(CASE WHEN length(testAccepted) > 3 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'nidContact' AS column_name, 65535::BIGINT AS size_limit, max(strlen(nidContact))::BIGINT AS largest, count(CASE WHEN strlen(nidContact) > 65535 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'referredHFName' AS column_name, 65535::BIGINT AS size_limit, max(strlen(referredHFName))::BIGINT AS largest, count(CASE WHEN strlen(referredHFName) > 65535 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'indexAddress' AS column_name, 65535::BIGINT AS size_limit, max(strlen(indexAddress))::BIGINT AS largest, count(CASE WHEN strlen(indexAddress) > 65535 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'patient_id' AS column_name, 2147483647::BIGINT AS size_limit, max(patient_id)::BIGINT AS largest, count(CASE WHEN patient_id > 2147483647 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'conviventePersonId' AS column_name, 2147483647::BIGINT AS size_limit, max(conviventePersonId)::BIGINT AS largest, count(CASE WHEN conviventePersonId > 2147483647 THEN 1 END) AS n_too_large FROM r
UNION ALL SELECT 'personContactId' AS column_name, 2147483647::BIGINT AS size_limit, max(personContactId)::BIGINT AS largest, count(CASE WHEN personContactId > 2147483647 THEN 1 END) AS n_too_large FROM r
