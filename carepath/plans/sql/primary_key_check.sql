SELECT 'medical_events' AS table_name, CAST(event_id AS BIGINT) AS key_value, count(*) AS occurrences FROM medical_events GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL UNION ALL SELECT 'admission_types' AS table_name, CAST(admission_type_id AS BIGINT) AS key_value, count(*) AS occurrences FROM admission_types GROUP BY admission_type_id HAVING count(*) > 1 OR admission_type_id IS NULL UNION ALL SELECT 'discharge_types' AS table_name, CAST(discharge_type_id AS BIGINT) AS key_value, count(*) AS occurrences FROM discharge_types GROUP BY discharge_type_id HAVING count(*) > 1 OR discharge_type_id IS NULL UNION ALL SELECT 'physicians' AS table_name, CAST(physician_id AS BIGINT) AS key_value, count(*) AS occurrences FROM physicians GROUP BY physician_id HAVING count(*) > 1 OR physician_id IS NULL UNION ALL SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS key_value, count(*) AS occurrences FROM patients GROUP BY patient_id HAVING count(*) > 1 OR patient_id IS NULL
