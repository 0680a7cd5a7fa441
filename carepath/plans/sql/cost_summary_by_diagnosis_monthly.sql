SELECT CAST(date_trunc('month', admit_date) AS DATE) AS summary_period, diagnosis_norm AS diagnosis_code,
  count(*) AS encounter_count, sum(total_cost) AS total_cost,
  CASE WHEN count(total_cost) > 0 THEN CAST(CAST(sign(CAST(round(sum(total_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(round(sum(total_cost) * 100) AS HUGEINT)) + count(total_cost)) // (2 * count(total_cost))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_cost,
  min(total_cost) AS min_cost, max(total_cost) AS max_cost,
  CASE WHEN count(length_of_stay) > 0 THEN CAST(CAST(sign(CAST(round(sum(length_of_stay) * 10) AS HUGEINT)) * ((2 * abs(CAST(round(sum(length_of_stay) * 10) AS HUGEINT)) + count(length_of_stay)) // (2 * count(length_of_stay))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(9,1)) END AS avg_length_of_stay
FROM fact_dx WHERE total_cost IS NOT NULL GROUP BY ALL
