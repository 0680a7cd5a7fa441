WITH early_raw AS (SELECT * FROM raw WHERE updated_at < TIMESTAMP '2024-07-01 00:00:00'),
early_newest AS (SELECT * FROM early_raw QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1),
early_staged AS (SELECT * FROM early_newest WHERE admit_d IS NOT NULL AND coalesce(length(diagnosis_code) <= 10, true)
                 AND coalesce(length(department) <= 50, true)),
early_fact AS (SELECT s.admit_d AS admit_date, coalesce(p.specialty, 'Unknown') AS specialty
               FROM early_staged s LEFT JOIN physicians p ON p.physician_id = s.physician_id),
stored AS (SELECT CAST(date_trunc('month', admit_date) AS DATE) AS report_period,
  count(*) FILTER (WHERE specialty = 'Cardiology') AS cardiology, count(*) FILTER (WHERE specialty = 'Orthopedics') AS orthopedics, count(*) FILTER (WHERE specialty = 'Neurology') AS neurology, count(*) FILTER (WHERE specialty = 'Oncology') AS oncology, count(*) FILTER (WHERE specialty = 'Internal Medicine') AS internal_medicine, count(*) FILTER (WHERE specialty = 'Emergency Medicine') AS emergency_medicine, count(*) FILTER (WHERE specialty = 'Surgery') AS surgery, count(*) FILTER (WHERE specialty = 'Pediatrics') AS pediatrics,
  count(*) FILTER (WHERE specialty NOT IN ('Cardiology', 'Orthopedics', 'Neurology', 'Oncology', 'Internal Medicine', 'Emergency Medicine', 'Surgery', 'Pediatrics')) AS other, count(*) AS total_encounters
  FROM early_fact GROUP BY 1),
new AS (SELECT CAST(date_trunc('month', admit_date) AS DATE) AS report_period,
  count(*) FILTER (WHERE specialty = 'Cardiology') AS cardiology, count(*) FILTER (WHERE specialty = 'Orthopedics') AS orthopedics, count(*) FILTER (WHERE specialty = 'Neurology') AS neurology, count(*) FILTER (WHERE specialty = 'Oncology') AS oncology, count(*) FILTER (WHERE specialty = 'Internal Medicine') AS internal_medicine, count(*) FILTER (WHERE specialty = 'Emergency Medicine') AS emergency_medicine, count(*) FILTER (WHERE specialty = 'Surgery') AS surgery, count(*) FILTER (WHERE specialty = 'Pediatrics') AS pediatrics,
  count(*) FILTER (WHERE specialty NOT IN ('Cardiology', 'Orthopedics', 'Neurology', 'Oncology', 'Internal Medicine', 'Emergency Medicine', 'Surgery', 'Pediatrics')) AS other, count(*) AS total_encounters
  FROM fact GROUP BY 1)
SELECT * FROM stored WHERE report_period NOT BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'
UNION ALL
SELECT * FROM new WHERE report_period BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'
