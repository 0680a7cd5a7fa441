WITH m AS (SELECT specialty, CAST(date_trunc('month', admit_date) AS DATE) AS admit_month, sum(total_cost) AS month_cost
  FROM fact WHERE total_cost IS NOT NULL GROUP BY ALL)
SELECT a.specialty, a.admit_month, CAST(a.month_cost AS DECIMAL(22,2)) AS month_cost,
  CAST((SELECT sum(b.month_cost) FROM m b WHERE b.specialty = a.specialty
        AND b.admit_month BETWEEN a.admit_month - INTERVAL 2 MONTH AND a.admit_month) AS DECIMAL(22,2)) AS rolling_3_month_cost
FROM m a
