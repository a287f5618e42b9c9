SELECT e.encounter_id, h.provider_key, h.specialty_key, h.department_key
FROM (SELECT DISTINCT * FROM encounters) e
JOIN provider_history h
  ON h.provider_id = e.provider_id
 AND h.effective_date <= CAST(e.encounter_date AS DATE)
 AND (h.end_date IS NULL OR CAST(e.encounter_date AS DATE) < h.end_date)
