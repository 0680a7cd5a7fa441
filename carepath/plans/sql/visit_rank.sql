SELECT event_id, patient_id, admit_date,
  CAST(row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, event_id) AS INTEGER) AS visit_rank
FROM fact
