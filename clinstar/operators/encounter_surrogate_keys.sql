SELECT encounter_id, CAST(row_number() OVER (ORDER BY encounter_id) AS BIGINT) AS encounter_key
FROM (SELECT DISTINCT encounter_id FROM encounters)
