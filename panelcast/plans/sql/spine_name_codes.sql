-- Name to code lookup from the coded spine.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH spine_rows AS (
WITH loaded AS (
    SELECT file_name,
           list_contains(h, 'pm2.5') AS has_pm25, list_contains(h, 'ozone') AS has_ozone,
           list_contains(h, 'co') AS has_co, list_contains(h, 'no2') AS has_no2
    FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) AS h FROM aqi_files)
    WHERE list_contains(h, 'state') AND list_contains(h, 'year')
      AND list_contains(h, 'median aqi') AND list_contains(h, 'days with aqi')
),
spine AS (
    SELECT coalesce(r.region_code, '00') AS state_fips, coalesce(r.region_abbr, 'NA') AS state_abbr,
           g.state, g.year, g.aqi_median, g.aqi_days, g.pm25, g.o3, g.co, g.no2
    FROM (
        SELECT a.file_name, a.state, a.year,
               avg(a.median_aqi) AS aqi_median, avg(a.days_with_aqi) AS aqi_days,
               CASE WHEN bool_and(l.has_pm25) THEN avg(a.pm25) END AS pm25,
               CASE WHEN bool_and(l.has_ozone) THEN avg(a.ozone) END AS o3,
               CASE WHEN bool_and(l.has_co) THEN avg(a.co) END AS co,
               CASE WHEN bool_and(l.has_no2) THEN avg(a.no2) END AS no2
        FROM aqi_county_year a JOIN loaded l USING (file_name)
        GROUP BY a.file_name, a.state, a.year
    ) g LEFT JOIN region_codes r ON lower(g.state) = r.region_name
)
SELECT * FROM spine
)
SELECT DISTINCT lower(state) AS name, state_fips FROM spine_rows
