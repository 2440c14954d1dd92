-- Row indexes exported more than once.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT row_index, count(*) AS copies FROM pollution_readings GROUP BY row_index HAVING count(*) > 1
