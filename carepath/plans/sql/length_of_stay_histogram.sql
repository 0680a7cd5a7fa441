SELECT admission_type,
  CASE WHEN length_of_stay IS NULL THEN 'open' WHEN length_of_stay < 0 THEN 'negative'
       WHEN length_of_stay = 0 THEN '0' WHEN length_of_stay = 1 THEN '1' WHEN length_of_stay = 2 THEN '2'
       WHEN length_of_stay <= 4 THEN '3-4' WHEN length_of_stay <= 7 THEN '5-7' WHEN length_of_stay <= 14 THEN '8-14'
       WHEN length_of_stay <= 30 THEN '15-30' ELSE '31+' END AS los_bucket,
  count(*) AS encounters
FROM fact GROUP BY ALL
