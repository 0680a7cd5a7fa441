SELECT admission_type, CAST(isodow(admit_date) AS INTEGER) AS weekday, count(*) AS encounters,
  count(DISTINCT isoyear(admit_date) * 100 + week(admit_date)) AS weeks_seen,
  count(*) / count(DISTINCT isoyear(admit_date) * 100 + week(admit_date)) AS avg_per_week
FROM fact GROUP BY ALL
