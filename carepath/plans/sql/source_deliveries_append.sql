SELECT d.delivery_date, rows_delivered, coalesce(rows_appended, 0) AS rows_appended, rows_invalid,
  rows_delivered - rows_invalid - coalesce(rows_appended, 0) AS rows_repeated
FROM (SELECT CAST(updated_at AS DATE) AS delivery_date, count(*) AS rows_delivered,
        count(*) FILTER (WHERE admit_d IS NULL OR length(diagnosis_code) > 10 OR length(department) > 50) AS rows_invalid
      FROM raw GROUP BY ALL) d
LEFT JOIN (SELECT delivery_date, count(*) AS rows_appended
      FROM (SELECT event_id, min(CAST(updated_at AS DATE)) AS delivery_date FROM raw
            WHERE admit_d IS NOT NULL AND coalesce(length(diagnosis_code), 0) <= 10 AND coalesce(length(department), 0) <= 50
            GROUP BY event_id) GROUP BY delivery_date) a ON a.delivery_date = d.delivery_date
