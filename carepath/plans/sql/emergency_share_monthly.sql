SELECT CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, count(*) AS encounters,
  count(*) FILTER (WHERE is_emergency) AS emergency_encounters,
  (count(*) FILTER (WHERE is_emergency)) / count(*) AS emergency_share
FROM fact GROUP BY 1
