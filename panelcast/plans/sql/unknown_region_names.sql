-- Region spellings of both sources that miss the region lookup, with row counts.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT 'aqi_county_year' AS source, state AS raw_name, count(*) AS n_rows
FROM aqi_county_year WHERE state IS NOT NULL AND lower(state) NOT IN (SELECT region_name FROM region_codes)
GROUP BY state
UNION ALL
SELECT 'pollution_readings' AS source, state AS raw_name, count(*) AS n_rows
FROM pollution_readings WHERE state IS NOT NULL AND lower(state) NOT IN (SELECT region_name FROM region_codes)
GROUP BY state
