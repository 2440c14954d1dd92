-- Cardiovascular rows whose year or rate cannot be read, with the reason.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT * EXCLUDE (y, r),
       CASE WHEN y IS NULL AND r IS NULL THEN 'both' WHEN y IS NULL THEN 'year' ELSE 'value' END AS reason
FROM (
    SELECT *, nullif(regexp_extract(year, '([0-9]{4})', 1), '') AS y,
           nullif(regexp_extract(replace(data_value, ',', '.'), '([0-9]+\.?[0-9]*)', 1), '') AS r
    FROM cardio_deaths
)
WHERE y IS NULL OR r IS NULL
