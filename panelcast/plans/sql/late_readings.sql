-- Readings dated before an earlier-exported reading of the same site.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH dated AS (
    SELECT row_index, site_id, CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) AS d
    FROM pollution_readings WHERE regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reading_date, '%Y-%m-%d') IS NOT NULL
),
prior AS (
    SELECT row_index, site_id, d,
           max(d) OVER (PARTITION BY site_id ORDER BY row_index RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
    FROM dated
)
SELECT DISTINCT row_index, site_id, d AS reading_date, prior_max_date FROM prior WHERE prior_max_date > d
