SELECT CAST(row_number() OVER (ORDER BY department_id, department_name) AS BIGINT) AS department_key,
       department_id, department_name
FROM (SELECT DISTINCT department_id, department_name FROM departments)
