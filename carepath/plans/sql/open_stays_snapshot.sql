SELECT event_id, patient_id, specialty, admission_type, admit_date,
  CAST(date_diff('day', admit_date, DATE '2024-12-31') AS INTEGER) AS days_in_house, total_cost IS NOT NULL AS has_cost
FROM fact WHERE discharge_date IS NULL AND admit_date <= DATE '2024-12-31'
