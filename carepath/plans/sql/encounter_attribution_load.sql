SELECT s.event_id, s.physician_id, s.admit_date, coalesce(h.specialty, 'Unknown') AS specialty_at_admission,
  coalesce(h.department, 'Unknown') AS department_at_admission
FROM staged s LEFT JOIN physician_history h
  ON h.physician_id = s.physician_id AND h.valid_from <= s.admit_date AND (h.valid_to IS NULL OR h.valid_to > s.admit_date)
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY h.valid_from DESC NULLS LAST) = 1
