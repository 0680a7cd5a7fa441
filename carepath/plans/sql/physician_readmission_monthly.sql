SELECT physician_id, CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, count(*) AS index_stays,
  count(*) FILTER (WHERE readmitted_30) AS readmitted_30, (count(*) FILTER (WHERE readmitted_30)) / count(*) AS rate_30
FROM index_flags GROUP BY 1, 2
