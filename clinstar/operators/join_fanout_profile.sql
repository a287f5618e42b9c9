SELECT diagnosis_rows, procedure_rows, CAST(count(*) AS BIGINT) AS encounters,
       CAST(diagnosis_rows * procedure_rows * count(*) AS BIGINT) AS pair_rows
FROM (
  SELECT i.encounter_id,
         CAST(coalesce(dx.n, 0) AS BIGINT) AS diagnosis_rows,
         CAST(coalesce(px.n, 0) AS BIGINT) AS procedure_rows
  FROM (SELECT encounter_id FROM encounters UNION SELECT encounter_id FROM encounter_diagnoses
        UNION SELECT encounter_id FROM encounter_procedures) i
  LEFT JOIN (SELECT encounter_id, count(*) AS n FROM encounter_diagnoses GROUP BY 1) dx USING (encounter_id)
  LEFT JOIN (SELECT encounter_id, count(*) AS n FROM encounter_procedures GROUP BY 1) px USING (encounter_id)
)
GROUP BY diagnosis_rows, procedure_rows
