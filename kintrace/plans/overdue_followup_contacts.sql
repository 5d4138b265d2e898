SELECT us, conviventePersonId, patient_id, allocatedToUserName,
       CAST(DATE '2024-12-31' - allocationDate AS BIGINT) AS days_since_allocation
FROM {{index_case_report}} r
WHERE allocationDate <= DATE '2024-11-30' AND hivTestResultIdAfter IS NULL
