SELECT 'physician' AS relation, count(*) FILTER (WHERE s.physician_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE s.physician_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM physicians t WHERE t.physician_id = s.physician_id)) AS unmatched_events,
  count(DISTINCT s.physician_id) FILTER (WHERE s.physician_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM physicians t WHERE t.physician_id = s.physician_id)) AS unmatched_values
FROM staged s UNION ALL SELECT 'patient' AS relation, count(*) FILTER (WHERE s.patient_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE s.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients t WHERE t.patient_id = s.patient_id)) AS unmatched_events,
  count(DISTINCT s.patient_id) FILTER (WHERE s.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients t WHERE t.patient_id = s.patient_id)) AS unmatched_values
FROM staged s UNION ALL SELECT 'admission_type' AS relation, count(*) FILTER (WHERE s.admission_type_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE s.admission_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admission_types t WHERE t.admission_type_id = s.admission_type_id)) AS unmatched_events,
  count(DISTINCT s.admission_type_id) FILTER (WHERE s.admission_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admission_types t WHERE t.admission_type_id = s.admission_type_id)) AS unmatched_values
FROM staged s UNION ALL SELECT 'discharge_type' AS relation, count(*) FILTER (WHERE s.discharge_type_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE s.discharge_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discharge_types t WHERE t.discharge_type_id = s.discharge_type_id)) AS unmatched_events,
  count(DISTINCT s.discharge_type_id) FILTER (WHERE s.discharge_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discharge_types t WHERE t.discharge_type_id = s.discharge_type_id)) AS unmatched_values
FROM staged s
