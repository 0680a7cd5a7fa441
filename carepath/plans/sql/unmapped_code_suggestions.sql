SELECT code_kind, code, standard_value, CAST(min(distance) AS INTEGER) AS distance, encounters
FROM (
  SELECT c.code_kind, c.code, c.encounters, s.standard_value, levenshtein(c.code, s.spelling) AS distance,
    min(levenshtein(c.code, s.spelling)) OVER (PARTITION BY c.code_kind, c.code) AS least
  FROM (SELECT code_kind, code, count(*) AS encounters
        FROM (SELECT 'diagnosis' AS code_kind, upper(trim(diagnosis_code)) AS code FROM newest
              UNION ALL SELECT 'department', upper(trim(department)) FROM newest)
        WHERE code <> '' GROUP BY ALL) c
  JOIN (SELECT code_kind, upper(raw_value) AS spelling, standard_value FROM code_map
        UNION SELECT code_kind, upper(standard_value), standard_value FROM code_map) s ON s.code_kind = c.code_kind
  WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.code_kind = c.code_kind AND c.code IN (upper(m.raw_value), upper(m.standard_value)))
)
WHERE distance = least GROUP BY ALL
