SELECT patient_id, count(*) AS encounters, min(admit_date) AS first_admit, max(admit_date) AS last_admit,
  CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost, CAST(sum(length_of_stay) AS BIGINT) AS total_days,
  count(*) FILTER (WHERE is_emergency) AS emergency_encounters, count(*) FILTER (WHERE discharge_date IS NULL) AS open_stays
FROM fact GROUP BY 1
