SELECT specialty_name, CAST(sum(returns) AS BIGINT) AS readmissions
FROM (
  SELECT provider_key, len(list_filter(days, lambda d: d > CAST(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) - DATE '2000-01-01' AS INTEGER) AND d <= CAST(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) - DATE '2000-01-01' AS INTEGER) + 30)) AS returns
  FROM fact_encounter
  JOIN (SELECT patient_key, list(CAST(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) - DATE '2000-01-01' AS INTEGER)) AS days FROM fact_encounter GROUP BY patient_key) USING (patient_key)
  WHERE encounter_type_key IN (SELECT encounter_type_key FROM dim_encounter_type WHERE encounter_type_name = 'Inpatient'))
JOIN dim_provider USING (provider_key)
JOIN dim_specialty USING (specialty_key)
GROUP BY specialty_name
HAVING sum(returns) > 0
ORDER BY readmissions DESC
