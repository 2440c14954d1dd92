-- Mean cardiovascular rate per region code and year from dirty text.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH cardio AS (
    SELECT state_fips, year, avg(rate) AS cardio_rate
    FROM (
        SELECT substr(lpad(locationid, CAST(greatest(length(locationid), 5) AS INTEGER), '0'), 1, 2) AS state_fips,
               CAST(nullif(regexp_extract(year, '([0-9]{4})', 1), '') AS INTEGER) AS year,
               TRY_CAST(nullif(regexp_extract(replace(data_value, ',', '.'), '([0-9]+\.?[0-9]*)', 1), '') AS DOUBLE) AS rate
        FROM cardio_deaths
    )
    WHERE year IS NOT NULL
    GROUP BY state_fips, year
)
SELECT * FROM cardio
