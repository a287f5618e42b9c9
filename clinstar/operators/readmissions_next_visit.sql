SELECT s.specialty_name, CAST(count(*) AS BIGINT) AS readmissions
FROM (
  SELECT *, lead(encounter_date) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS next_date
  FROM (SELECT DISTINCT * FROM encounters) WHERE patient_id IS NOT NULL
) e
JOIN providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
WHERE e.encounter_type = 'Inpatient'
  AND e.next_date > e.discharge_date
  AND e.next_date <= e.discharge_date + INTERVAL 30 DAY
GROUP BY s.specialty_name
ORDER BY readmissions DESC
