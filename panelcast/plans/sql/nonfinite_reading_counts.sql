-- Nulls, NaN values and infinities of each reading measure.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT 'o3_mean' AS measure, count(*) FILTER (WHERE o3_mean IS NULL) AS n_null, count(*) FILTER (WHERE isnan(o3_mean)) AS n_nan, count(*) FILTER (WHERE isinf(o3_mean)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'o3_1st_max_value' AS measure, count(*) FILTER (WHERE o3_1st_max_value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(o3_1st_max_value)) AS n_nan, count(*) FILTER (WHERE isinf(o3_1st_max_value)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'o3_1st_max_hour' AS measure, count(*) FILTER (WHERE o3_1st_max_hour IS NULL) AS n_null, count(*) FILTER (WHERE isnan(o3_1st_max_hour)) AS n_nan, count(*) FILTER (WHERE isinf(o3_1st_max_hour)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'o3_aqi' AS measure, count(*) FILTER (WHERE o3_aqi IS NULL) AS n_null, count(*) FILTER (WHERE isnan(o3_aqi)) AS n_nan, count(*) FILTER (WHERE isinf(o3_aqi)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'co_mean' AS measure, count(*) FILTER (WHERE co_mean IS NULL) AS n_null, count(*) FILTER (WHERE isnan(co_mean)) AS n_nan, count(*) FILTER (WHERE isinf(co_mean)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'co_1st_max_value' AS measure, count(*) FILTER (WHERE co_1st_max_value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(co_1st_max_value)) AS n_nan, count(*) FILTER (WHERE isinf(co_1st_max_value)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'co_1st_max_hour' AS measure, count(*) FILTER (WHERE co_1st_max_hour IS NULL) AS n_null, count(*) FILTER (WHERE isnan(co_1st_max_hour)) AS n_nan, count(*) FILTER (WHERE isinf(co_1st_max_hour)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'co_aqi' AS measure, count(*) FILTER (WHERE co_aqi IS NULL) AS n_null, count(*) FILTER (WHERE isnan(co_aqi)) AS n_nan, count(*) FILTER (WHERE isinf(co_aqi)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'so2_mean' AS measure, count(*) FILTER (WHERE so2_mean IS NULL) AS n_null, count(*) FILTER (WHERE isnan(so2_mean)) AS n_nan, count(*) FILTER (WHERE isinf(so2_mean)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'so2_1st_max_value' AS measure, count(*) FILTER (WHERE so2_1st_max_value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(so2_1st_max_value)) AS n_nan, count(*) FILTER (WHERE isinf(so2_1st_max_value)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'so2_1st_max_hour' AS measure, count(*) FILTER (WHERE so2_1st_max_hour IS NULL) AS n_null, count(*) FILTER (WHERE isnan(so2_1st_max_hour)) AS n_nan, count(*) FILTER (WHERE isinf(so2_1st_max_hour)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'so2_aqi' AS measure, count(*) FILTER (WHERE so2_aqi IS NULL) AS n_null, count(*) FILTER (WHERE isnan(so2_aqi)) AS n_nan, count(*) FILTER (WHERE isinf(so2_aqi)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'no2_mean' AS measure, count(*) FILTER (WHERE no2_mean IS NULL) AS n_null, count(*) FILTER (WHERE isnan(no2_mean)) AS n_nan, count(*) FILTER (WHERE isinf(no2_mean)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'no2_1st_max_value' AS measure, count(*) FILTER (WHERE no2_1st_max_value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(no2_1st_max_value)) AS n_nan, count(*) FILTER (WHERE isinf(no2_1st_max_value)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'no2_1st_max_hour' AS measure, count(*) FILTER (WHERE no2_1st_max_hour IS NULL) AS n_null, count(*) FILTER (WHERE isnan(no2_1st_max_hour)) AS n_nan, count(*) FILTER (WHERE isinf(no2_1st_max_hour)) AS n_inf FROM pollution_readings
UNION ALL
SELECT 'no2_aqi' AS measure, count(*) FILTER (WHERE no2_aqi IS NULL) AS n_null, count(*) FILTER (WHERE isnan(no2_aqi)) AS n_nan, count(*) FILTER (WHERE isinf(no2_aqi)) AS n_inf FROM pollution_readings
