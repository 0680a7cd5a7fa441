WITH v AS (SELECT DISTINCT event_id, updated_at, total_cost, discharge_date, discharge_type_id, diagnosis_code, physician_id FROM medical_events),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at) = 1),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1),
c AS (SELECT event_id, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at FROM v GROUP BY 1 HAVING count(*) >= 2)
SELECT c.*, f.total_cost IS DISTINCT FROM l.total_cost AS cost_changed,
  f.discharge_date IS DISTINCT FROM l.discharge_date AS discharge_changed,
  f.discharge_type_id IS DISTINCT FROM l.discharge_type_id AS discharge_type_changed,
  f.diagnosis_code IS DISTINCT FROM l.diagnosis_code AS diagnosis_changed,
  f.physician_id IS DISTINCT FROM l.physician_id AS physician_changed
FROM c JOIN f USING (event_id) JOIN l USING (event_id)
