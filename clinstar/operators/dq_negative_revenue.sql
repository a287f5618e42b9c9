SELECT CAST(count(*) FILTER (WHERE total_allowed_amount < 0) AS BIGINT) AS negative_revenue
FROM fact_encounter
