SELECT site, patient_id, min(date_created) AS first_enrolled
FROM cohort_member
WHERE cohort_id = 8 AND CAST(date_created AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY site, patient_id
