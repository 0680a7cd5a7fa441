SELECT CAST(CASE grouping(admit_year, admission_type, specialty) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
  CAST(admit_year AS INTEGER) AS admit_year, admission_type, specialty, count(*) AS encounters,
  CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM (SELECT year(admit_date) AS admit_year, admission_type, specialty, total_cost FROM fact WHERE total_cost IS NOT NULL)
GROUP BY ROLLUP (admit_year, admission_type, specialty)
