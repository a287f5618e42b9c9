SELECT CAST(row_number() OVER (ORDER BY procedure_id, cpt_code, description) AS BIGINT) AS procedure_key,
       procedure_id, cpt_code, description
FROM (SELECT DISTINCT procedure_id, cpt_code, cpt_description AS description FROM procedure_codes)
