SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, diagnosis_code) AS INTEGER) AS cost_rank, *
FROM (SELECT diagnosis_norm AS diagnosis_code, count(*) AS encounters,
        CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost, CASE WHEN count(total_cost) > 0 THEN CAST(CAST(sign(CAST(round(sum(total_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(round(sum(total_cost) * 100) AS HUGEINT)) + count(total_cost)) // (2 * count(total_cost))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_cost
      FROM fact_dx WHERE total_cost IS NOT NULL AND diagnosis_norm IS NOT NULL GROUP BY 1)
ORDER BY total_cost DESC, diagnosis_code LIMIT 20
