SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, discharge_type, count(*) AS stays,
  CASE WHEN count(length_of_stay) > 0 THEN CAST(CAST(sign(CAST(10 * sum(length_of_stay) AS HUGEINT)) * ((2 * abs(CAST(10 * sum(length_of_stay) AS HUGEINT)) + count(length_of_stay)) // (2 * count(length_of_stay))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(7,1)) END AS avg_length_of_stay
FROM fact WHERE discharge_date IS NOT NULL GROUP BY ALL
