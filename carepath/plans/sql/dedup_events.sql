SELECT event_id, patient_id, physician_id, admit_date, discharge_date, admission_type_id,
  discharge_type_id, total_cost, diagnosis_code, department, created_at, updated_at, delivery_count, version_count
FROM newest
