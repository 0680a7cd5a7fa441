WITH fv AS (SELECT patient_id, CAST(date_trunc('month', min(admit_date)) AS DATE) AS cohort_month FROM fact GROUP BY 1),
pm AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', admit_date) AS DATE) AS admit_month FROM fact),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM fv GROUP BY 1)
SELECT fv.cohort_month,
  CAST((year(pm.admit_month) - year(fv.cohort_month)) * 12 + month(pm.admit_month) - month(fv.cohort_month) AS INTEGER) AS months_since,
  any_value(sz.cohort_size) AS cohort_size, count(*) AS active_patients
FROM pm JOIN fv USING (patient_id) JOIN sz USING (cohort_month) GROUP BY 1, 2
