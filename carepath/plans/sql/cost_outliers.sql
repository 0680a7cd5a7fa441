WITH c AS (SELECT event_id, admission_type, total_cost,
    avg(CAST(total_cost AS DOUBLE)) OVER (PARTITION BY admission_type) AS group_mean,
    stddev_pop(CAST(total_cost AS DOUBLE)) OVER (PARTITION BY admission_type) AS group_std
  FROM fact WHERE total_cost IS NOT NULL)
SELECT *, (CAST(total_cost AS DOUBLE) - group_mean) / group_std AS z_score FROM c
WHERE group_std > 0 AND (CAST(total_cost AS DOUBLE) - group_mean) / group_std > 3
