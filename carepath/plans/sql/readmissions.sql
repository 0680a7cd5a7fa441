SELECT row_number() OVER (ORDER BY patient_id, initial_event_id, readmit_event_id) AS readmission_id,
  patient_id, initial_event_id, initial_admit_date, initial_discharge, initial_diagnosis,
  readmit_event_id, readmit_date, readmit_diagnosis, days_to_readmit, true AS is_30_day_readmit,
  days_to_readmit <= 7 AS is_7_day_readmit FROM pairs
