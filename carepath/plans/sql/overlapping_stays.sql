SELECT a.patient_id, a.event_id AS first_event_id, b.event_id AS second_event_id,
  CAST(date_diff('day', greatest(a.admit_date, b.admit_date), least(a.discharge_date, b.discharge_date)) AS INTEGER) AS overlap_days
FROM fact a JOIN fact b ON a.patient_id = b.patient_id AND a.event_id < b.event_id
WHERE a.discharge_date > a.admit_date AND b.discharge_date > b.admit_date
  AND a.admit_date < b.discharge_date AND b.admit_date < a.discharge_date
