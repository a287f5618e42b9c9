SELECT specialty_name, CAST(sum(returns) AS BIGINT) AS readmissions
FROM (
  SELECT stay.provider_id,
         len(list_filter(visits.dates, lambda d: d > stay.discharge_date AND d <= stay.discharge_date + INTERVAL 30 DAY)) AS returns
  FROM (SELECT DISTINCT encounter_id, patient_id, provider_id, discharge_date FROM encounters WHERE encounter_type = 'Inpatient') stay
  JOIN (SELECT patient_id, list(encounter_date) AS dates
        FROM (SELECT DISTINCT encounter_id, patient_id, encounter_date FROM encounters)
        GROUP BY patient_id) visits USING (patient_id))
JOIN providers USING (provider_id)
JOIN specialties USING (specialty_id)
GROUP BY specialty_name
HAVING sum(returns) > 0
ORDER BY readmissions DESC
