SELECT CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, count(*) AS encounters,
  count(*) FILTER (WHERE created_at > CAST(admit_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late_encounters,
  CAST(max(date_diff('day', admit_date, CAST(created_at AS DATE))) AS INTEGER) AS max_lag_days,
  (count(*) FILTER (WHERE created_at > CAST(admit_date AS TIMESTAMP) + INTERVAL 30 DAY)) / count(*) AS late_share
FROM staged GROUP BY 1
