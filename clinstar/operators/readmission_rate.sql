SELECT specialty_name,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE readmitted) AS BIGINT) AS readmitted_stays,
       CAST(count(*) FILTER (WHERE readmitted) AS DOUBLE) / count(*) AS rate
FROM (
  SELECT s.specialty_name,
         EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM encounters) r
                 WHERE r.patient_id = e.patient_id
                   AND r.encounter_date > e.discharge_date
                   AND r.encounter_date <= e.discharge_date + INTERVAL 30 DAY) AS readmitted
  FROM (SELECT DISTINCT * FROM encounters) e
  JOIN providers p ON p.provider_id = e.provider_id
  JOIN specialties s ON s.specialty_id = p.specialty_id
  WHERE e.encounter_type = 'Inpatient'
)
GROUP BY specialty_name
