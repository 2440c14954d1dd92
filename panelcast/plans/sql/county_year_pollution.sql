-- Reading means per region code, county and year of valid dates.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH loaded AS (
    SELECT file_name
    FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) AS h FROM aqi_files)
    WHERE list_contains(h, 'state') AND list_contains(h, 'year')
      AND list_contains(h, 'median aqi') AND list_contains(h, 'days with aqi')
),
names AS (
    SELECT region_name AS name, region_code AS state_fips FROM region_codes
    UNION ALL
    SELECT DISTINCT lower(a.state) AS name, '00' AS state_fips
    FROM aqi_county_year a JOIN loaded l USING (file_name)
    WHERE lower(a.state) NOT IN (SELECT region_name FROM region_codes)
)
SELECT n.state_fips, p.county, year(try_strptime(p.reading_date, '%Y-%m-%d')) AS year, count(*) AS n_readings,
       avg(CASE WHEN isnan(p.o3_mean) THEN NULL ELSE p.o3_mean END) AS o3_mean,
       avg(CASE WHEN isnan(p.o3_1st_max_value) THEN NULL ELSE p.o3_1st_max_value END) AS o3_1st_max_value,
       avg(CASE WHEN isnan(p.o3_1st_max_hour) THEN NULL ELSE p.o3_1st_max_hour END) AS o3_1st_max_hour,
       avg(CASE WHEN isnan(p.o3_aqi) THEN NULL ELSE p.o3_aqi END) AS o3_aqi,
       avg(CASE WHEN isnan(p.co_mean) THEN NULL ELSE p.co_mean END) AS co_mean,
       avg(CASE WHEN isnan(p.co_1st_max_value) THEN NULL ELSE p.co_1st_max_value END) AS co_1st_max_value,
       avg(CASE WHEN isnan(p.co_1st_max_hour) THEN NULL ELSE p.co_1st_max_hour END) AS co_1st_max_hour,
       avg(CASE WHEN isnan(p.co_aqi) THEN NULL ELSE p.co_aqi END) AS co_aqi,
       avg(CASE WHEN isnan(p.so2_mean) THEN NULL ELSE p.so2_mean END) AS so2_mean,
       avg(CASE WHEN isnan(p.so2_1st_max_value) THEN NULL ELSE p.so2_1st_max_value END) AS so2_1st_max_value,
       avg(CASE WHEN isnan(p.so2_1st_max_hour) THEN NULL ELSE p.so2_1st_max_hour END) AS so2_1st_max_hour,
       avg(CASE WHEN isnan(p.so2_aqi) THEN NULL ELSE p.so2_aqi END) AS so2_aqi,
       avg(CASE WHEN isnan(p.no2_mean) THEN NULL ELSE p.no2_mean END) AS no2_mean,
       avg(CASE WHEN isnan(p.no2_1st_max_value) THEN NULL ELSE p.no2_1st_max_value END) AS no2_1st_max_value,
       avg(CASE WHEN isnan(p.no2_1st_max_hour) THEN NULL ELSE p.no2_1st_max_hour END) AS no2_1st_max_hour,
       avg(CASE WHEN isnan(p.no2_aqi) THEN NULL ELSE p.no2_aqi END) AS no2_aqi
FROM pollution_readings p JOIN names n ON lower(p.state) = n.name
WHERE regexp_full_match(p.reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p.reading_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3
