SELECT event_id, updated_at, admit_d AS admit_date, discharge_d AS discharge_date,
  admit_d IS NULL AS admit_date_invalid, (discharge_date IS NOT NULL AND discharge_d IS NULL) AS discharge_date_invalid,
  coalesce(discharge_d < admit_d, false) AS discharge_before_admit
FROM raw
