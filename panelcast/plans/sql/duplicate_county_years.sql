-- County-years reported more than once across loaded county files.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH loaded AS (
    SELECT file_name
    FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) AS h FROM aqi_files)
    WHERE list_contains(h, 'state') AND list_contains(h, 'year')
      AND list_contains(h, 'median aqi') AND list_contains(h, 'days with aqi')
)
SELECT lower(trim(a.state)) AS region, a.county, a.year, count(*) AS n_rows, list_sort(list_distinct(list(a.file_name))) AS files
FROM aqi_county_year a JOIN loaded l USING (file_name)
GROUP BY 1, 2, 3
HAVING count(*) > 1
