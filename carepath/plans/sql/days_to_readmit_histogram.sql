WITH d AS (SELECT CAST(range AS INTEGER) AS days_to_readmit FROM range(1, 31)),
g AS (SELECT days_to_readmit, count(*) AS pairs, count(DISTINCT patient_id) AS patients FROM pairs GROUP BY 1),
t AS (SELECT count(*) AS total FROM pairs)
SELECT d.days_to_readmit, coalesce(g.pairs, 0) AS pairs, coalesce(g.patients, 0) AS patients,
  CASE WHEN t.total > 0 THEN coalesce(g.pairs, 0) / t.total ELSE 0.0 END AS share
FROM d LEFT JOIN g USING (days_to_readmit), t
