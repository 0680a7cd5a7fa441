SELECT CAST(year(admit_date) AS INTEGER) AS admit_year, patient_id, count(*) AS admissions,
  count(*) FILTER (WHERE is_emergency) AS emergency_admissions, CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost,
  CAST(sum(length_of_stay) AS BIGINT) AS total_days
FROM fact GROUP BY 1, 2 HAVING count(*) >= 4
