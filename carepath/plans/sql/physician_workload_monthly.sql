SELECT physician_id, CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, count(*) AS encounters,
  count(DISTINCT patient_id) AS patients, count(*) FILTER (WHERE is_emergency) AS emergency_encounters,
  count(*) FILTER (WHERE discharge_date IS NULL) AS open_stays
FROM fact GROUP BY 1, 2
