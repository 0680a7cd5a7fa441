WITH r AS (SELECT event_id, readmitted_30 FROM index_flags)
SELECT f.physician_id, f.physician_name, f.specialty, count(*) AS encounters, count(DISTINCT f.patient_id) AS patients,
  CAST(sum(f.total_cost) AS DECIMAL(18,2)) AS total_cost, CASE WHEN count(f.total_cost) > 0 THEN CAST(CAST(sign(CAST(round(sum(f.total_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(round(sum(f.total_cost) * 100) AS HUGEINT)) + count(f.total_cost)) // (2 * count(f.total_cost))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_cost,
  CASE WHEN count(f.length_of_stay) > 0 THEN CAST(CAST(sign(CAST(10 * sum(f.length_of_stay) AS HUGEINT)) * ((2 * abs(CAST(10 * sum(f.length_of_stay) AS HUGEINT)) + count(f.length_of_stay)) // (2 * count(f.length_of_stay))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(7,1)) END AS avg_length_of_stay,
  count(*) FILTER (WHERE f.discharge_date IS NOT NULL) AS index_stays,
  count(*) FILTER (WHERE r.readmitted_30) AS readmitted_30,
  CASE WHEN count(*) FILTER (WHERE f.discharge_date IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE r.readmitted_30)) / (count(*) FILTER (WHERE f.discharge_date IS NOT NULL)) END AS readmit_rate_30
FROM fact f LEFT JOIN r USING (event_id)
WHERE f.physician_id IN (SELECT physician_id FROM physicians)
GROUP BY 1, 2, 3
