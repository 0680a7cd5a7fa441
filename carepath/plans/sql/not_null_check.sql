SELECT 'medical_events' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_count FROM medical_events UNION ALL SELECT 'medical_events' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM medical_events UNION ALL SELECT 'medical_events' AS table_name, 'admit_date' AS column_name, count(*) FILTER (WHERE admit_d IS NULL) AS null_count FROM raw UNION ALL SELECT 'admission_types' AS table_name, 'admission_type_id' AS column_name, count(*) FILTER (WHERE admission_type_id IS NULL) AS null_count FROM admission_types UNION ALL SELECT 'admission_types' AS table_name, 'admission_type_code' AS column_name, count(*) FILTER (WHERE admission_type_code IS NULL) AS null_count FROM admission_types UNION ALL SELECT 'admission_types' AS table_name, 'admission_type_desc' AS column_name, count(*) FILTER (WHERE admission_type_desc IS NULL) AS null_count FROM admission_types UNION ALL SELECT 'discharge_types' AS table_name, 'discharge_type_id' AS column_name, count(*) FILTER (WHERE discharge_type_id IS NULL) AS null_count FROM discharge_types UNION ALL SELECT 'discharge_types' AS table_name, 'discharge_type_code' AS column_name, count(*) FILTER (WHERE discharge_type_code IS NULL) AS null_count FROM discharge_types UNION ALL SELECT 'discharge_types' AS table_name, 'discharge_type_desc' AS column_name, count(*) FILTER (WHERE discharge_type_desc IS NULL) AS null_count FROM discharge_types UNION ALL SELECT 'physicians' AS table_name, 'physician_id' AS column_name, count(*) FILTER (WHERE physician_id IS NULL) AS null_count FROM physicians UNION ALL SELECT 'physicians' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_count FROM physicians UNION ALL SELECT 'physicians' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_count FROM physicians UNION ALL SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM patients
