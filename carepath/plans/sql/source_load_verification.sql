SELECT 'admission_types' AS table_name, count(*) AS row_count FROM admission_types
UNION ALL SELECT 'discharge_types', count(*) FROM discharge_types
UNION ALL SELECT 'physicians', count(*) FROM physicians
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'medical_events', count(*) FROM medical_events
