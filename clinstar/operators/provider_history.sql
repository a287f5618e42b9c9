SELECT provider_key, provider_id, full_name, specialty_key, department_key, effective_date, end_date, is_current
FROM (
  SELECT CAST(CASE WHEN kind = 0 THEN provider_key
                   ELSE (SELECT max(provider_key) FROM dim_provider)
                        + row_number() OVER (PARTITION BY kind ORDER BY d, provider_id) END AS BIGINT) AS provider_key,
         provider_id, full_name, specialty_key, department_key,
         d AS effective_date,
         lead(d) OVER (PARTITION BY provider_id ORDER BY d, kind) AS end_date,
         lead(d) OVER (PARTITION BY provider_id ORDER BY d, kind) IS NULL AS is_current
  FROM (
    SELECT *,
           lag(specialty_key) OVER w AS prev_spec,
           lag(department_key) OVER w AS prev_dept,
           lag(kind) OVER w AS prev_kind
    FROM (
      SELECT provider_key, provider_id, full_name, specialty_key, department_key, effective_date AS d, 0 AS kind
      FROM dim_provider
      UNION ALL
      SELECT NULL, s.provider_id, s.first_name || ' ' || s.last_name, sp.specialty_key, dp.department_key,
             s.snapshot_date, 1
      FROM (SELECT DISTINCT * FROM provider_snapshots) s
      JOIN dim_specialty sp ON sp.specialty_id = s.specialty_id
      JOIN dim_department dp ON dp.department_id = s.department_id
    )
    WINDOW w AS (PARTITION BY provider_id ORDER BY d, kind)
  )
  WHERE kind = 0
     OR prev_kind IS NULL
     OR prev_spec IS DISTINCT FROM specialty_key
     OR prev_dept IS DISTINCT FROM department_key
)
