SELECT CAST(date_trunc('month', s.admit_date) AS DATE) AS admit_month,
  CASE WHEN s.department IS NOT NULL THEN coalesce(m.standard_value, upper(trim(s.department))) END AS department,
  count(*) AS encounters, count(s.total_cost) AS costed_encounters, CAST(sum(s.total_cost) AS DECIMAL(22,2)) AS total_cost
FROM staged s LEFT JOIN code_norm m ON m.code_kind = 'department' AND m.raw_value = upper(trim(s.department))
GROUP BY ALL
