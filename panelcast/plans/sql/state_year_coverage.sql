-- Readings, distinct sites and date span behind each regional yearly mean.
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
SELECT n.state_fips, year(try_strptime(p.reading_date, '%Y-%m-%d')) AS year, count(*) AS n_readings,
       count(DISTINCT p.site_id) AS n_sites,
       CAST(min(try_strptime(p.reading_date, '%Y-%m-%d')) AS DATE) AS first_date,
       CAST(max(try_strptime(p.reading_date, '%Y-%m-%d')) AS DATE) AS last_date
FROM pollution_readings p JOIN names n ON lower(p.state) = n.name
WHERE regexp_full_match(p.reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p.reading_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
