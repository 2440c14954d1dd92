-- Mean respiratory rate per padded region code and year.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH resp AS (
    SELECT lpad(CAST(fips AS VARCHAR), CAST(greatest(length(CAST(fips AS VARCHAR)), 2) AS INTEGER), '0') AS state_fips,
           year_id AS year,
           avg(CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS resp_rate
    FROM resp_deaths
    WHERE fips IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM resp
