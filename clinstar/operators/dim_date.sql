SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend,
       strftime(d, '%B') AS month_name,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS t(d)
