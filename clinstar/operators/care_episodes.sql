SELECT patient_id, min(encounter_date) AS episode_start, max(ended) AS episode_end,
       count(*) AS encounters,
       count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_stays,
       CAST(coalesce(sum(billed), 0) AS DECIMAL(22,2)) AS total_allowed_amount
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS episode
  FROM (
    SELECT *, CASE WHEN encounter_date <= max(ended) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 DAY
                   THEN 0 ELSE 1 END AS begins
    FROM (
      SELECT DISTINCT *, greatest(encounter_date, coalesce(discharge_date, encounter_date)) AS ended
      FROM encounters
      WHERE patient_id IS NOT NULL AND CAST(encounter_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31')))
LEFT JOIN (SELECT encounter_id, sum(allowed_amount) AS billed FROM billing GROUP BY encounter_id) USING (encounter_id)
GROUP BY patient_id, episode
