SELECT encounter_id, patient_id, provider_id, encounter_type, encounter_date, discharge_date
FROM (SELECT DISTINCT * FROM encounters) e
WHERE encounter_id NOT IN (SELECT encounter_id FROM encounter_changes)
UNION ALL
SELECT encounter_id, patient_id, provider_id, encounter_type, encounter_date, discharge_date
FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY change_seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM encounter_changes))
WHERE rn = 1 AND op IN ('I', 'U')
