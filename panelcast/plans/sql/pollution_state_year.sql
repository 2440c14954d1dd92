-- Mean of the row index and the sixteen measures per region code and year of valid dates.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH loaded AS (
    SELECT file_name,
           list_contains(h, 'pm2.5') AS has_pm25, list_contains(h, 'ozone') AS has_ozone,
           list_contains(h, 'co') AS has_co, list_contains(h, 'no2') AS has_no2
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
),
pollution AS (
    SELECT n.state_fips, year(try_strptime(p.reading_date, '%Y-%m-%d')) AS year,
           avg(CAST(p.row_index AS DOUBLE)) AS unnamed_0,
           avg(CASE WHEN isnan(o3_mean) THEN NULL ELSE o3_mean END) AS o3_mean,
           avg(CASE WHEN isnan(o3_1st_max_value) THEN NULL ELSE o3_1st_max_value END) AS o3_1st_max_value,
           avg(CASE WHEN isnan(o3_1st_max_hour) THEN NULL ELSE o3_1st_max_hour END) AS o3_1st_max_hour,
           avg(CASE WHEN isnan(o3_aqi) THEN NULL ELSE o3_aqi END) AS o3_aqi,
           avg(CASE WHEN isnan(co_mean) THEN NULL ELSE co_mean END) AS co_mean,
           avg(CASE WHEN isnan(co_1st_max_value) THEN NULL ELSE co_1st_max_value END) AS co_1st_max_value,
           avg(CASE WHEN isnan(co_1st_max_hour) THEN NULL ELSE co_1st_max_hour END) AS co_1st_max_hour,
           avg(CASE WHEN isnan(co_aqi) THEN NULL ELSE co_aqi END) AS co_aqi,
           avg(CASE WHEN isnan(so2_mean) THEN NULL ELSE so2_mean END) AS so2_mean,
           avg(CASE WHEN isnan(so2_1st_max_value) THEN NULL ELSE so2_1st_max_value END) AS so2_1st_max_value,
           avg(CASE WHEN isnan(so2_1st_max_hour) THEN NULL ELSE so2_1st_max_hour END) AS so2_1st_max_hour,
           avg(CASE WHEN isnan(so2_aqi) THEN NULL ELSE so2_aqi END) AS so2_aqi,
           avg(CASE WHEN isnan(no2_mean) THEN NULL ELSE no2_mean END) AS no2_mean,
           avg(CASE WHEN isnan(no2_1st_max_value) THEN NULL ELSE no2_1st_max_value END) AS no2_1st_max_value,
           avg(CASE WHEN isnan(no2_1st_max_hour) THEN NULL ELSE no2_1st_max_hour END) AS no2_1st_max_hour,
           avg(CASE WHEN isnan(no2_aqi) THEN NULL ELSE no2_aqi END) AS no2_aqi
    FROM pollution_readings p JOIN names n ON lower(p.state) = n.name
    WHERE regexp_full_match(p.reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(p.reading_date, '%Y-%m-%d') IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM pollution
