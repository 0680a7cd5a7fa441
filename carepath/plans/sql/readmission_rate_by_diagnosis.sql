SELECT diagnosis_norm AS diagnosis_code, count(*) AS index_stays,
  count(*) FILTER (WHERE readmitted_30) AS readmitted_30, (count(*) FILTER (WHERE readmitted_30)) / count(*) AS rate_30,
  count(*) FILTER (WHERE same_dx) AS same_diagnosis_readmits
FROM index_flags GROUP BY 1
