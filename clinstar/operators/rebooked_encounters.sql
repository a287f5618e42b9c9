WITH visits AS (
    SELECT DISTINCT encounter_id, patient_id, provider_id, encounter_type, encounter_date FROM encounters
    UNION
    SELECT encounter_id, patient_id, provider_id, encounter_type, encounter_date FROM clinic_encounters
    WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)
),
followed AS (
    SELECT
        encounter_id,
        patient_id,
        provider_id,
        encounter_date,
        lead(encounter_id) OVER visit AS next_encounter_id,
        lead(encounter_date) OVER visit AS next_encounter_date
    FROM visits
    WHERE encounter_type = 'Outpatient' AND patient_id IS NOT NULL AND provider_id IS NOT NULL
    WINDOW visit AS (PARTITION BY patient_id, provider_id ORDER BY encounter_date, encounter_id)
)
SELECT * FROM followed WHERE next_encounter_date <= encounter_date + INTERVAL 7 DAY
