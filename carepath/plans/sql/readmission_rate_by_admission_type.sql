SELECT admission_type, count(*) AS index_stays, count(*) FILTER (WHERE readmitted_30) AS readmitted_30,
  count(*) FILTER (WHERE readmitted_7) AS readmitted_7,
  (count(*) FILTER (WHERE readmitted_30)) / count(*) AS rate_30, (count(*) FILTER (WHERE readmitted_7)) / count(*) AS rate_7
FROM index_flags GROUP BY 1
