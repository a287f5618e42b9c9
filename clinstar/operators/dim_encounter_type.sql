SELECT CAST(row_number() OVER (ORDER BY encounter_type_name) AS BIGINT) AS encounter_type_key,
       encounter_type_name
FROM (SELECT DISTINCT encounter_type AS encounter_type_name FROM encounters WHERE encounter_type IS NOT NULL)
