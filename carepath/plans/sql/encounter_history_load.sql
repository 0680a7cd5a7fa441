SELECT event_id, updated_at AS valid_from, lead(updated_at) OVER e AS valid_to,
  CAST(row_number() OVER e AS INTEGER) AS version_no, lead(updated_at) OVER e IS NULL AS is_current,
  admit_d IS NOT NULL AND coalesce(length(diagnosis_code), 0) <= 10 AND coalesce(length(department), 0) <= 50 AS is_valid,
  patient_id, physician_id, admit_d AS admit_date, discharge_d AS discharge_date, admission_type_id, discharge_type_id,
  total_cost, diagnosis_code, department
FROM (SELECT DISTINCT * FROM raw) WINDOW e AS (PARTITION BY event_id ORDER BY updated_at)
