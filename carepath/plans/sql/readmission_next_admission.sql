SELECT patient_id, initial_event_id, initial_admit_date, initial_discharge, initial_diagnosis,
  readmit_event_id, readmit_date, readmit_diagnosis, days_to_readmit, true AS is_30_day_readmit,
  days_to_readmit <= 7 AS is_7_day_readmit FROM pairs
QUALIFY row_number() OVER (PARTITION BY initial_event_id ORDER BY readmit_date, readmit_event_id) = 1
