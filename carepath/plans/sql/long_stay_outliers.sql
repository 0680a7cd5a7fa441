WITH s AS (SELECT event_id, patient_id, specialty, length_of_stay,
    row_number() OVER (PARTITION BY specialty ORDER BY length_of_stay) AS pos,
    count(*) OVER (PARTITION BY specialty) AS n
  FROM fact WHERE length_of_stay IS NOT NULL),
p AS (SELECT specialty, min(length_of_stay) AS p99 FROM s WHERE pos = CAST(ceil(0.99 * n) AS BIGINT) GROUP BY 1)
SELECT s.event_id, s.patient_id, s.specialty, s.length_of_stay, CAST(p.p99 AS INTEGER) AS specialty_p99
FROM s JOIN p USING (specialty) WHERE s.length_of_stay > p.p99
