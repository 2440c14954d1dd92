-- Per-site daily means of the four pollutant means once every reading has streamed in.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT site_id, CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) AS day, count(*) AS n_readings,
       avg(CASE WHEN isnan(o3_mean) THEN NULL ELSE o3_mean END) AS o3_mean,
       avg(CASE WHEN isnan(co_mean) THEN NULL ELSE co_mean END) AS co_mean,
       avg(CASE WHEN isnan(so2_mean) THEN NULL ELSE so2_mean END) AS so2_mean,
       avg(CASE WHEN isnan(no2_mean) THEN NULL ELSE no2_mean END) AS no2_mean
FROM pollution_readings
WHERE regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reading_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
