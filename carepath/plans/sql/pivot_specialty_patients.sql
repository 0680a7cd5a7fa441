SELECT CAST(date_trunc('month', admit_date) AS DATE) AS report_period,
  count(DISTINCT patient_id) FILTER (WHERE specialty = 'Cardiology') AS cardiology, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Orthopedics') AS orthopedics, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Neurology') AS neurology, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Oncology') AS oncology, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Internal Medicine') AS internal_medicine, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Emergency Medicine') AS emergency_medicine, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Surgery') AS surgery, count(DISTINCT patient_id) FILTER (WHERE specialty = 'Pediatrics') AS pediatrics,
  count(DISTINCT patient_id) FILTER (WHERE specialty NOT IN ('Cardiology', 'Orthopedics', 'Neurology', 'Oncology', 'Internal Medicine', 'Emergency Medicine', 'Surgery', 'Pediatrics')) AS other,
  count(DISTINCT patient_id) AS total_patients
FROM fact GROUP BY 1
