SELECT *, CAST(date_key // 10000 AS INTEGER) AS year FROM fact_encounter
