WITH snap AS (
  SELECT DISTINCT * FROM provider_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM provider_snapshots)
),
resolved AS (
  SELECT s.provider_id, s.first_name || ' ' || s.last_name AS full_name,
         sp.specialty_key, dp.department_key, s.snapshot_date
  FROM snap s
  JOIN dim_specialty sp ON sp.specialty_id = s.specialty_id
  JOIN dim_department dp ON dp.department_id = s.department_id
),
changed AS (
  SELECT r.* FROM resolved r
  LEFT JOIN (SELECT * FROM dim_provider WHERE is_current) c ON c.provider_id = r.provider_id
  WHERE c.provider_id IS NULL
     OR c.specialty_key IS DISTINCT FROM r.specialty_key
     OR c.department_key IS DISTINCT FROM r.department_key
)
SELECT p.provider_key, p.provider_id, p.full_name, p.specialty_key, p.department_key, p.effective_date,
       CASE WHEN p.is_current AND p.provider_id IN (SELECT provider_id FROM changed)
            THEN (SELECT max(snapshot_date) FROM snap) ELSE p.end_date END AS end_date,
       CASE WHEN p.is_current AND p.provider_id IN (SELECT provider_id FROM changed)
            THEN FALSE ELSE p.is_current END AS is_current
FROM dim_provider p
UNION ALL
SELECT CAST((SELECT max(provider_key) FROM dim_provider) + row_number() OVER (ORDER BY provider_id) AS BIGINT),
       provider_id, full_name, specialty_key, department_key, snapshot_date, CAST(NULL AS DATE), TRUE
FROM changed
