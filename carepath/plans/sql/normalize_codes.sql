SELECT n.event_id,
  CASE WHEN n.diagnosis_code IS NOT NULL THEN coalesce(d.standard_value, upper(trim(n.diagnosis_code))) END AS diagnosis_code,
  CASE WHEN n.department IS NOT NULL THEN coalesce(p.standard_value, upper(trim(n.department))) END AS department
FROM newest n
LEFT JOIN code_norm d ON d.code_kind = 'diagnosis' AND d.raw_value = upper(trim(n.diagnosis_code))
LEFT JOIN code_norm p ON p.code_kind = 'department' AND p.raw_value = upper(trim(n.department))
