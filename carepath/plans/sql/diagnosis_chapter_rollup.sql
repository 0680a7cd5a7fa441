SELECT CAST(grouping(chapter) + grouping(code) AS INTEGER) AS grouping_level, chapter, code AS diagnosis_code, description,
  count(*) AS encounters, count(DISTINCT patient_id) AS patients, CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost,
  CASE WHEN count(length_of_stay) > 0 THEN CAST(CAST(sign(sum(length_of_stay)) * ((20 * abs(CAST(sum(length_of_stay) AS HUGEINT))
    + count(length_of_stay)) // (2 * count(length_of_stay))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(9,1)) END AS avg_length_of_stay
FROM (SELECT f.*, diagnosis_norm AS code, coalesce(t.chapter, 'Unknown') AS chapter, coalesce(t.description, 'Unknown') AS description
      FROM fact_dx f LEFT JOIN diagnosis_titles t ON t.diagnosis_code = f.diagnosis_norm)
GROUP BY GROUPING SETS ((chapter, code, description), (chapter), ())
