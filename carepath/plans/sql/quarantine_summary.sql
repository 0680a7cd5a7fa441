WITH r AS (
  SELECT 'bad_admit_date' AS reason, CAST(NULL AS DATE) AS admit_month FROM classified WHERE bad_admit
  UNION ALL SELECT 'diagnosis_too_long', CAST(date_trunc('month', admit_d) AS DATE) FROM classified WHERE diag_long
  UNION ALL SELECT 'department_too_long', CAST(date_trunc('month', admit_d) AS DATE) FROM classified WHERE dept_long)
SELECT reason, admit_month, count(*) AS events FROM r GROUP BY ALL
