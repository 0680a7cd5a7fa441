SELECT a.dx AS diagnosis_a, b.dx AS diagnosis_b, count(*) AS patients_both,
  any_value(a.n) AS patients_a, any_value(b.n) AS patients_b,
  count(*)::DOUBLE * any_value(a.everyone) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM (SELECT *, count(*) OVER (PARTITION BY dx) AS n, (SELECT count(DISTINCT patient_id) FROM fact_dx
        WHERE diagnosis_norm IS NOT NULL) AS everyone
      FROM (SELECT DISTINCT patient_id, diagnosis_norm AS dx FROM fact_dx WHERE diagnosis_norm IS NOT NULL)) a
JOIN (SELECT *, count(*) OVER (PARTITION BY dx) AS n
      FROM (SELECT DISTINCT patient_id, diagnosis_norm AS dx FROM fact_dx WHERE diagnosis_norm IS NOT NULL)) b
  ON a.patient_id = b.patient_id AND a.dx < b.dx
GROUP BY 1, 2
