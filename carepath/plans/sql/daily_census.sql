WITH days AS (SELECT CAST(d AS DATE) AS census_date FROM
    (SELECT unnest(generate_series(min(admit_date), max(admit_date), INTERVAL 1 DAY)) AS d FROM fact))
SELECT census_date,
  (SELECT count(*) FROM fact f WHERE f.admit_date <= census_date AND (f.discharge_date IS NULL OR f.discharge_date > census_date)) AS in_house,
  (SELECT count(*) FROM fact f WHERE f.admit_date = census_date) AS admissions,
  (SELECT count(*) FROM fact f WHERE f.discharge_date = census_date) AS discharges
FROM days
