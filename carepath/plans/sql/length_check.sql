SELECT 'medical_events' AS table_name, 'diagnosis_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE length(diagnosis_code) > 10) AS over_length_count, CAST(max(length(diagnosis_code)) AS INTEGER) AS longest FROM medical_events UNION ALL SELECT 'medical_events' AS table_name, 'department' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(department) > 50) AS over_length_count, CAST(max(length(department)) AS INTEGER) AS longest FROM medical_events UNION ALL SELECT 'physicians' AS table_name, 'npi' AS column_name, 10 AS max_length, count(*) FILTER (WHERE length(npi) > 10) AS over_length_count, CAST(max(length(npi)) AS INTEGER) AS longest FROM physicians UNION ALL SELECT 'physicians' AS table_name, 'first_name' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(first_name) > 50) AS over_length_count, CAST(max(length(first_name)) AS INTEGER) AS longest FROM physicians UNION ALL SELECT 'physicians' AS table_name, 'last_name' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(last_name) > 50) AS over_length_count, CAST(max(length(last_name)) AS INTEGER) AS longest FROM physicians UNION ALL SELECT 'physicians' AS table_name, 'specialty' AS column_name, 100 AS max_length, count(*) FILTER (WHERE length(specialty) > 100) AS over_length_count, CAST(max(length(specialty)) AS INTEGER) AS longest FROM physicians UNION ALL SELECT 'physicians' AS table_name, 'department' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(department) > 50) AS over_length_count, CAST(max(length(department)) AS INTEGER) AS longest FROM physicians UNION ALL SELECT 'patients' AS table_name, 'mrn' AS column_name, 20 AS max_length, count(*) FILTER (WHERE length(mrn) > 20) AS over_length_count, CAST(max(length(mrn)) AS INTEGER) AS longest FROM patients UNION ALL SELECT 'patients' AS table_name, 'first_name' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(first_name) > 50) AS over_length_count, CAST(max(length(first_name)) AS INTEGER) AS longest FROM patients UNION ALL SELECT 'patients' AS table_name, 'last_name' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(last_name) > 50) AS over_length_count, CAST(max(length(last_name)) AS INTEGER) AS longest FROM patients UNION ALL SELECT 'patients' AS table_name, 'gender' AS column_name, 1 AS max_length, count(*) FILTER (WHERE length(gender) > 1) AS over_length_count, CAST(max(length(gender)) AS INTEGER) AS longest FROM patients UNION ALL SELECT 'patients' AS table_name, 'zip_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE length(zip_code) > 10) AS over_length_count, CAST(max(length(zip_code)) AS INTEGER) AS longest FROM patients UNION ALL SELECT 'admission_types' AS table_name, 'admission_type_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE length(admission_type_code) > 10) AS over_length_count, CAST(max(length(admission_type_code)) AS INTEGER) AS longest FROM admission_types UNION ALL SELECT 'admission_types' AS table_name, 'admission_type_desc' AS column_name, 100 AS max_length, count(*) FILTER (WHERE length(admission_type_desc) > 100) AS over_length_count, CAST(max(length(admission_type_desc)) AS INTEGER) AS longest FROM admission_types UNION ALL SELECT 'discharge_types' AS table_name, 'discharge_type_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE length(discharge_type_code) > 10) AS over_length_count, CAST(max(length(discharge_type_code)) AS INTEGER) AS longest FROM discharge_types UNION ALL SELECT 'discharge_types' AS table_name, 'discharge_type_desc' AS column_name, 100 AS max_length, count(*) FILTER (WHERE length(discharge_type_desc) > 100) AS over_length_count, CAST(max(length(discharge_type_desc)) AS INTEGER) AS longest FROM discharge_types
