SELECT 'dim_date' AS table_name, 'day' AS rule, CAST(count(*) FILTER (WHERE day NOT BETWEEN 1 AND 31) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS rule, CAST(count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS rule, CAST(count(*) FILTER (WHERE year < 1900) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter' AS rule, CAST(count(*) FILTER (WHERE quarter NOT BETWEEN 1 AND 4) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'week_of_year' AS rule, CAST(count(*) FILTER (WHERE week_of_year NOT BETWEEN 1 AND 53) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day_of_week' AS rule, CAST(count(*) FILTER (WHERE day_of_week NOT BETWEEN 0 AND 6) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_patient' AS table_name, 'gender' AS rule, CAST(count(*) FILTER (WHERE gender NOT IN ('M', 'F', 'O')) AS BIGINT) AS violations FROM dim_patient
UNION ALL
SELECT 'fact_encounter' AS table_name, 'total_allowed_amount' AS rule, CAST(count(*) FILTER (WHERE total_allowed_amount < 0) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'fact_encounter' AS table_name, 'diagnosis_count' AS rule, CAST(count(*) FILTER (WHERE diagnosis_count < 0) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'fact_encounter' AS table_name, 'procedure_count' AS rule, CAST(count(*) FILTER (WHERE procedure_count < 0) AS BIGINT) AS violations FROM fact_encounter
