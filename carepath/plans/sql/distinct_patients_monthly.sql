SELECT CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, count(DISTINCT patient_id) AS patients, count(*) AS encounters
FROM fact GROUP BY 1
