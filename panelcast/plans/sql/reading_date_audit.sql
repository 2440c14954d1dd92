-- Readings counted by date status and the year their text starts with.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT CASE WHEN reading_date IS NULL THEN 'null' WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reading_date, '%Y-%m-%d') IS NOT NULL THEN 'valid' ELSE 'invalid' END AS status,
       CASE WHEN regexp_full_match(substr(reading_date, 1, 4), '[0-9]{4}') THEN CAST(substr(reading_date, 1, 4) AS INTEGER) END AS lead_year,
       count(*) AS n_rows
FROM pollution_readings
GROUP BY 1, 2
