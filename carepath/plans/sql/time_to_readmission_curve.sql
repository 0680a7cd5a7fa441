SELECT admission_type, day, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY admission_type ORDER BY day) AS not_returned
FROM (
  SELECT admission_type, day, returned, CAST(sum(observed) OVER (PARTITION BY admission_type ORDER BY day DESC) AS BIGINT) AS at_risk
  FROM (SELECT admission_type, CAST(date_diff('day', discharge_date, coalesce(next, final)) AS INTEGER) AS day,
          count(*) AS observed, count(next) AS returned
        FROM (SELECT f.admission_type, f.discharge_date, (SELECT max(admit_date) FROM fact) AS final,
                (SELECT min(r.admit_date) FROM fact r WHERE r.patient_id = f.patient_id AND r.admit_date > f.discharge_date) AS next
              FROM fact f WHERE f.discharge_date <= (SELECT max(admit_date) FROM fact))
        GROUP BY ALL)
) WHERE returned > 0
