-- Readings whose date or region can never reach a regional mean, with the reason.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH loaded AS (
    SELECT file_name
    FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) AS h FROM aqi_files)
    WHERE list_contains(h, 'state') AND list_contains(h, 'year')
      AND list_contains(h, 'median aqi') AND list_contains(h, 'days with aqi')
),
names AS (
    SELECT region_name AS name FROM region_codes
    UNION
    SELECT lower(a.state) FROM aqi_county_year a JOIN loaded l USING (file_name)
),
flagged AS (
    SELECT row_index, site_id, reading_date, state,
           NOT coalesce(regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reading_date, '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
           (state IS NULL OR lower(state) NOT IN (SELECT name FROM names)) AS bad_region
    FROM pollution_readings
)
SELECT row_index, site_id, reading_date, state,
       CASE WHEN bad_date AND bad_region THEN 'both' WHEN bad_date THEN 'date' ELSE 'region' END AS reason
FROM flagged WHERE bad_date OR bad_region
