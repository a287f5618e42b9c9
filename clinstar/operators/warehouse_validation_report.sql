SELECT 'check_not_null' AS "check", * FROM check_not_null
UNION ALL SELECT 'check_unique', * FROM check_unique
UNION ALL SELECT 'check_foreign_keys', * FROM check_foreign_keys
UNION ALL SELECT 'check_domains', * FROM check_domains
UNION ALL SELECT 'check_type_bounds', * FROM check_type_bounds
UNION ALL SELECT 'dq_null_keys', 'fact_encounter', 'null_patient_key', null_patient_keys FROM dq_null_keys
UNION ALL SELECT 'dq_null_keys', 'fact_encounter', 'null_provider_key', null_provider_keys FROM dq_null_keys
UNION ALL SELECT 'dq_negative_revenue', 'fact_encounter', 'negative_revenue', negative_revenue FROM dq_negative_revenue
UNION ALL SELECT 'dq_duplicate_encounters', 'fact_encounter', 'duplicate_encounter_id',
                 (SELECT CAST(count(*) AS BIGINT) FROM (SELECT encounter_id FROM fact_encounter
                  WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1))
