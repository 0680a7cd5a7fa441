SELECT physician_id, physician_name, count(*) AS index_stays, count_if(readmitted_30) AS readmitted_30,
  sum(rate) AS expected_30, CASE WHEN sum(rate) <> 0 THEN count_if(readmitted_30) / sum(rate) END AS excess_ratio
FROM (SELECT *, avg(readmitted_30::INT) OVER (PARTITION BY age_group, admission_type,
        coalesce(substr(diagnosis_norm, 1, 1), '')) AS rate FROM index_flags)
GROUP BY ALL
