SELECT accrual_month, specialty, count(*) AS stays, CAST(sum(upto - before) AS BIGINT) AS patient_days,
  CAST(CAST(sum(sign(cents) * ((2 * abs(cents) * upto + days) // (2 * days) - (2 * abs(cents) * before + days) // (2 * days)))
    AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS accrued_cost
FROM (
  SELECT specialty, cents, CAST(m AS DATE) AS accrual_month, CAST(date_diff('day', admit_date, last_day) + 1 AS HUGEINT) AS days,
    CAST(date_diff('day', admit_date, least(last_day, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE))) + 1 AS HUGEINT) AS upto,
    CAST(greatest(date_diff('day', admit_date, CAST(m AS DATE)), 0) AS HUGEINT) AS before
  FROM (SELECT specialty, admit_date, CAST(total_cost * 100 AS HUGEINT) AS cents,
          CASE WHEN discharge_date >= admit_date THEN discharge_date ELSE admit_date END AS last_day
        FROM fact WHERE total_cost IS NOT NULL),
    LATERAL (SELECT unnest(generate_series(date_trunc('month', admit_date), date_trunc('month', last_day), INTERVAL 1 MONTH)) AS m)
) GROUP BY ALL
