SELECT CASE WHEN length(zip_code) >= 3 THEN substr(zip_code, 1, 3) END AS zip3,
  count(DISTINCT patient_id) AS patients, count(*) AS encounters, CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost
FROM fact_dx GROUP BY 1
