WITH fv AS (SELECT patient_id, min(admit_date) AS first_visit FROM fact GROUP BY 1),
pm AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', admit_date) AS DATE) AS admit_month FROM fact)
SELECT pm.admit_month,
  count(*) FILTER (WHERE CAST(date_trunc('month', fv.first_visit) AS DATE) = pm.admit_month) AS new_patients,
  count(*) FILTER (WHERE CAST(date_trunc('month', fv.first_visit) AS DATE) < pm.admit_month) AS returning_patients
FROM pm JOIN fv USING (patient_id) GROUP BY 1
