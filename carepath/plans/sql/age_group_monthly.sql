SELECT CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, age_group, count(*) AS encounters,
  count(DISTINCT patient_id) AS patients, CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost
FROM fact GROUP BY ALL
