SELECT CAST(updated_at AS DATE) AS arrival_date, count(*) AS row_count,
  count(*) - count(DISTINCT CAST(event_id AS VARCHAR) || '|' || CAST(updated_at AS VARCHAR)) AS repeated_rows,
  count(*) FILTER (WHERE admit_d IS NULL) AS bad_admit_date,
  count(*) FILTER (WHERE physician_id IS NULL) AS null_physician,
  count(*) FILTER (WHERE admit_d IS NOT NULL AND created_at > CAST(admit_d AS TIMESTAMP) + INTERVAL 30 DAY) AS late_rows
FROM raw GROUP BY 1
