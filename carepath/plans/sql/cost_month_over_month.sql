WITH m AS (SELECT admission_type, CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, CAST(sum(total_cost) AS DECIMAL(22,2)) AS month_cost
  FROM fact WHERE total_cost IS NOT NULL GROUP BY ALL)
SELECT a.admission_type, a.admit_month, a.month_cost, b.month_cost AS prev_month_cost,
  CASE WHEN b.month_cost <> 0 THEN CAST((a.month_cost - b.month_cost) AS DOUBLE) / CAST(b.month_cost AS DOUBLE) END AS change_ratio
FROM m a LEFT JOIN m b ON b.admission_type = a.admission_type AND b.admit_month = CAST(a.admit_month - INTERVAL 1 MONTH AS DATE)
