SELECT CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, count(*) AS rows_written FROM fact GROUP BY 1
