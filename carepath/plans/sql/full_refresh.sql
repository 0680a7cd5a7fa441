SELECT 'medical_encounters' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'cost_summary', count(*) FROM (SELECT DISTINCT date_trunc('month', admit_date), admission_type, specialty FROM fact WHERE total_cost IS NOT NULL)
UNION ALL SELECT 'first_visits', count(DISTINCT patient_id) FROM fact
UNION ALL SELECT 'readmission_analysis', count(*) FROM pairs
UNION ALL SELECT 'specialty_counts', count(DISTINCT date_trunc('month', admit_date)) FROM fact
