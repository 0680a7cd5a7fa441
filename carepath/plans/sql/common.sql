-- The staging date rule: trimmed, exactly YYYY-MM-DD, a real day from year 1.
raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(admit_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND substr(trim(admit_date), 1, 4) <> '0000'
         THEN CAST(try_strptime(trim(admit_date), '%Y-%m-%d') AS DATE) END AS admit_d,
    CASE WHEN regexp_full_match(trim(discharge_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND substr(trim(discharge_date), 1, 4) <> '0000'
         THEN CAST(try_strptime(trim(discharge_date), '%Y-%m-%d') AS DATE) END AS discharge_d
  FROM medical_events
),
-- Newest version per encounter; equal (event_id, updated_at) rows are copies.
newest AS (
  SELECT *,
    count(*) OVER (PARTITION BY event_id) AS delivery_count,
    count(DISTINCT updated_at) OVER (PARTITION BY event_id) AS version_count
  FROM raw
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
classified AS (
  SELECT *,
    admit_d IS NULL AS bad_admit,
    coalesce(length(diagnosis_code) > 10, false) AS diag_long,
    coalesce(length(department) > 50, false) AS dept_long
  FROM newest
),
staged AS (
  SELECT event_id, patient_id, physician_id, admit_d AS admit_date, discharge_d AS discharge_date,
         admission_type_id, discharge_type_id, total_cost, diagnosis_code, department,
         created_at, updated_at,
         (discharge_date IS NOT NULL AND discharge_d IS NULL) AS discharge_date_invalid,
         version_count
  FROM classified WHERE NOT bad_admit AND NOT diag_long AND NOT dept_long
),
code_norm AS (
  SELECT code_kind, raw_value, min(standard_value) AS standard_value FROM code_map GROUP BY ALL
),
fact_dx AS (
  SELECT s.event_id, s.patient_id, s.physician_id,
    CASE WHEN p.physician_id IS NOT NULL
         THEN coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '')
         ELSE 'Unassigned' END AS physician_name,
    coalesce(p.specialty, 'Unknown') AS specialty,
    s.admit_date, s.discharge_date,
    CAST(date_diff('day', s.admit_date, s.discharge_date) AS INTEGER) AS length_of_stay,
    coalesce(a.admission_type_desc, 'Unknown') AS admission_type,
    coalesce(a.is_emergency, false) AS is_emergency,
    coalesce(d.discharge_type_desc, 'Not Discharged') AS discharge_type,
    CAST(year(s.admit_date) - year(pt.date_of_birth) AS INTEGER) AS patient_age,
    CASE WHEN year(s.admit_date) - year(pt.date_of_birth) < 18 THEN '0-17'
         WHEN year(s.admit_date) - year(pt.date_of_birth) < 45 THEN '18-44'
         WHEN year(s.admit_date) - year(pt.date_of_birth) < 65 THEN '45-64'
         ELSE '65+' END AS age_group,
    s.total_cost,
    s.diagnosis_code,
    CASE WHEN s.diagnosis_code IS NOT NULL
         THEN coalesce(m.standard_value, upper(trim(s.diagnosis_code))) END AS diagnosis_norm,
    pt.gender, pt.zip_code
  FROM staged s
  LEFT JOIN physicians p ON p.physician_id = s.physician_id
  LEFT JOIN patients pt ON pt.patient_id = s.patient_id
  LEFT JOIN admission_types a ON a.admission_type_id = s.admission_type_id
  LEFT JOIN discharge_types d ON d.discharge_type_id = s.discharge_type_id
  LEFT JOIN code_norm m ON m.code_kind = 'diagnosis' AND m.raw_value = upper(trim(s.diagnosis_code))
),
fact AS (
  SELECT event_id, patient_id, physician_id, physician_name, specialty, admit_date,
         discharge_date, length_of_stay, admission_type, is_emergency, discharge_type,
         patient_age, age_group, total_cost
  FROM fact_dx
),
pairs AS (
  SELECT i.patient_id, i.event_id AS initial_event_id, i.admit_date AS initial_admit_date,
         i.discharge_date AS initial_discharge, i.diagnosis_code AS initial_diagnosis,
         i.diagnosis_norm AS initial_norm,
         r.event_id AS readmit_event_id, r.admit_date AS readmit_date,
         r.diagnosis_code AS readmit_diagnosis, r.diagnosis_norm AS readmit_norm,
         CAST(date_diff('day', i.discharge_date, r.admit_date) AS INTEGER) AS days_to_readmit
  FROM fact_dx i JOIN fact_dx r
    ON r.patient_id = i.patient_id
   AND i.discharge_date IS NOT NULL
   AND r.admit_date > i.discharge_date
   AND date_diff('day', i.discharge_date, r.admit_date) <= 30
),
index_flags AS (
  SELECT f.*,
    EXISTS (SELECT 1 FROM pairs p WHERE p.initial_event_id = f.event_id) AS readmitted_30,
    EXISTS (SELECT 1 FROM pairs p WHERE p.initial_event_id = f.event_id AND p.days_to_readmit <= 7) AS readmitted_7,
    EXISTS (SELECT 1 FROM pairs p WHERE p.initial_event_id = f.event_id AND p.initial_norm = p.readmit_norm) AS same_dx
  FROM fact_dx f WHERE f.discharge_date IS NOT NULL
),
