-- Header report of every county file.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH h AS (
    SELECT file_name, list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) AS header FROM aqi_files
)
SELECT h.file_name, h.header,
       list_filter(['state', 'year', 'median aqi', 'days with aqi'], lambda x: NOT list_contains(h.header, x)) AS missing,
       list_filter(['pm2.5', 'ozone', 'co', 'no2'], lambda x: list_contains(h.header, x)) AS optional,
       len(list_filter(['state', 'year', 'median aqi', 'days with aqi'], lambda x: NOT list_contains(h.header, x))) = 0 AS loaded,
       coalesce(c.n, 0) AS n_rows
FROM h LEFT JOIN (SELECT file_name, count(*) AS n FROM aqi_county_year GROUP BY 1) c USING (file_name)
