SELECT admit_month, known_month, encounters, known_cost,
  CASE WHEN final <> 0 THEN known_cost::DOUBLE / final::DOUBLE END AS completion
FROM (
  SELECT *, max(CASE WHEN known_month = last_month THEN known_cost END) OVER (PARTITION BY admit_month) AS final
  FROM (
    SELECT CAST(date_trunc('month', admit_d) AS DATE) AS admit_month, known_month, count(*) AS encounters,
      sum(total_cost) AS known_cost, any_value(last_month) AS last_month
    FROM (
      SELECT r.*, m.known_month, m.last_month
      FROM raw r JOIN (SELECT DISTINCT CAST(date_trunc('month', updated_at) AS DATE) AS known_month,
                         CAST(date_trunc('month', max(updated_at) OVER ()) AS DATE) AS last_month FROM raw) m
        ON r.updated_at < m.known_month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY event_id, known_month ORDER BY updated_at DESC) = 1)
    WHERE admit_d IS NOT NULL AND coalesce(length(diagnosis_code), 0) <= 10 AND coalesce(length(department), 0) <= 50
    GROUP BY ALL))
