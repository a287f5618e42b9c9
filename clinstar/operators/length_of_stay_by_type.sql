SELECT encounter_type, CAST(year(encounter_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS stays,
       round(avg(date_diff('microsecond', encounter_date, discharge_date) / 86400e6), 4) AS avg_days,
       round(max(date_diff('microsecond', encounter_date, discharge_date) / 86400e6), 4) AS max_days
FROM (SELECT DISTINCT * FROM encounters)
WHERE encounter_type IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= encounter_date
GROUP BY encounter_type, year(encounter_date)
