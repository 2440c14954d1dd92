-- Median, mean and population scale of each measure over the filled site-month panel.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH means AS (
SELECT site_id, CAST(date_trunc('month', try_strptime(reading_date, '%Y-%m-%d')) AS DATE) AS month, count(*) AS n_readings,
       avg(CASE WHEN isnan(o3_mean) THEN NULL ELSE o3_mean END) AS o3_mean,
       avg(CASE WHEN isnan(o3_1st_max_value) THEN NULL ELSE o3_1st_max_value END) AS o3_1st_max_value,
       avg(CASE WHEN isnan(o3_1st_max_hour) THEN NULL ELSE o3_1st_max_hour END) AS o3_1st_max_hour,
       avg(CASE WHEN isnan(o3_aqi) THEN NULL ELSE o3_aqi END) AS o3_aqi,
       avg(CASE WHEN isnan(co_mean) THEN NULL ELSE co_mean END) AS co_mean,
       avg(CASE WHEN isnan(co_1st_max_value) THEN NULL ELSE co_1st_max_value END) AS co_1st_max_value,
       avg(CASE WHEN isnan(co_1st_max_hour) THEN NULL ELSE co_1st_max_hour END) AS co_1st_max_hour,
       avg(CASE WHEN isnan(co_aqi) THEN NULL ELSE co_aqi END) AS co_aqi,
       avg(CASE WHEN isnan(so2_mean) THEN NULL ELSE so2_mean END) AS so2_mean,
       avg(CASE WHEN isnan(so2_1st_max_value) THEN NULL ELSE so2_1st_max_value END) AS so2_1st_max_value,
       avg(CASE WHEN isnan(so2_1st_max_hour) THEN NULL ELSE so2_1st_max_hour END) AS so2_1st_max_hour,
       avg(CASE WHEN isnan(so2_aqi) THEN NULL ELSE so2_aqi END) AS so2_aqi,
       avg(CASE WHEN isnan(no2_mean) THEN NULL ELSE no2_mean END) AS no2_mean,
       avg(CASE WHEN isnan(no2_1st_max_value) THEN NULL ELSE no2_1st_max_value END) AS no2_1st_max_value,
       avg(CASE WHEN isnan(no2_1st_max_hour) THEN NULL ELSE no2_1st_max_hour END) AS no2_1st_max_hour,
       avg(CASE WHEN isnan(no2_aqi) THEN NULL ELSE no2_aqi END) AS no2_aqi
FROM pollution_readings
WHERE regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reading_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
),
filled AS (
    SELECT site_id, month, n_readings,
       coalesce(last_value(o3_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(o3_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_mean,
       coalesce(last_value(o3_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(o3_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_1st_max_value,
       coalesce(last_value(o3_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(o3_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_1st_max_hour,
       coalesce(last_value(o3_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(o3_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_aqi,
       coalesce(last_value(co_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(co_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_mean,
       coalesce(last_value(co_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(co_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_1st_max_value,
       coalesce(last_value(co_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(co_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_1st_max_hour,
       coalesce(last_value(co_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(co_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_aqi,
       coalesce(last_value(so2_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(so2_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_mean,
       coalesce(last_value(so2_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(so2_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_1st_max_value,
       coalesce(last_value(so2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(so2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_1st_max_hour,
       coalesce(last_value(so2_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(so2_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_aqi,
       coalesce(last_value(no2_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(no2_mean IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_mean,
       coalesce(last_value(no2_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(no2_1st_max_value IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_1st_max_value,
       coalesce(last_value(no2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(no2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_1st_max_hour,
       coalesce(last_value(no2_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(no2_aqi IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_aqi
    FROM means
)
SELECT 0 AS position, 'o3_mean' AS measure, (SELECT quantile_cont(o3_mean, 0.5) FROM filled WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)) AS median, avg(coalesce(CASE WHEN isfinite(o3_mean) THEN o3_mean END, (SELECT quantile_cont(o3_mean, 0.5) FROM filled WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_mean) THEN o3_mean END, (SELECT quantile_cont(o3_mean, 0.5) FROM filled WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)))) AS scale FROM filled
UNION ALL
SELECT 1 AS position, 'o3_1st_max_value' AS measure, (SELECT quantile_cont(o3_1st_max_value, 0.5) FROM filled WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)) AS median, avg(coalesce(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, (SELECT quantile_cont(o3_1st_max_value, 0.5) FROM filled WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, (SELECT quantile_cont(o3_1st_max_value, 0.5) FROM filled WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)))) AS scale FROM filled
UNION ALL
SELECT 2 AS position, 'o3_1st_max_hour' AS measure, (SELECT quantile_cont(o3_1st_max_hour, 0.5) FROM filled WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)) AS median, avg(coalesce(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, (SELECT quantile_cont(o3_1st_max_hour, 0.5) FROM filled WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, (SELECT quantile_cont(o3_1st_max_hour, 0.5) FROM filled WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)))) AS scale FROM filled
UNION ALL
SELECT 3 AS position, 'o3_aqi' AS measure, (SELECT quantile_cont(o3_aqi, 0.5) FROM filled WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)) AS median, avg(coalesce(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, (SELECT quantile_cont(o3_aqi, 0.5) FROM filled WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, (SELECT quantile_cont(o3_aqi, 0.5) FROM filled WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)))) AS scale FROM filled
UNION ALL
SELECT 4 AS position, 'co_mean' AS measure, (SELECT quantile_cont(co_mean, 0.5) FROM filled WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)) AS median, avg(coalesce(CASE WHEN isfinite(co_mean) THEN co_mean END, (SELECT quantile_cont(co_mean, 0.5) FROM filled WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_mean) THEN co_mean END, (SELECT quantile_cont(co_mean, 0.5) FROM filled WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)))) AS scale FROM filled
UNION ALL
SELECT 5 AS position, 'co_1st_max_value' AS measure, (SELECT quantile_cont(co_1st_max_value, 0.5) FROM filled WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)) AS median, avg(coalesce(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, (SELECT quantile_cont(co_1st_max_value, 0.5) FROM filled WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, (SELECT quantile_cont(co_1st_max_value, 0.5) FROM filled WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)))) AS scale FROM filled
UNION ALL
SELECT 6 AS position, 'co_1st_max_hour' AS measure, (SELECT quantile_cont(co_1st_max_hour, 0.5) FROM filled WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)) AS median, avg(coalesce(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, (SELECT quantile_cont(co_1st_max_hour, 0.5) FROM filled WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, (SELECT quantile_cont(co_1st_max_hour, 0.5) FROM filled WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)))) AS scale FROM filled
UNION ALL
SELECT 7 AS position, 'co_aqi' AS measure, (SELECT quantile_cont(co_aqi, 0.5) FROM filled WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)) AS median, avg(coalesce(CASE WHEN isfinite(co_aqi) THEN co_aqi END, (SELECT quantile_cont(co_aqi, 0.5) FROM filled WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_aqi) THEN co_aqi END, (SELECT quantile_cont(co_aqi, 0.5) FROM filled WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)))) AS scale FROM filled
UNION ALL
SELECT 8 AS position, 'so2_mean' AS measure, (SELECT quantile_cont(so2_mean, 0.5) FROM filled WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)) AS median, avg(coalesce(CASE WHEN isfinite(so2_mean) THEN so2_mean END, (SELECT quantile_cont(so2_mean, 0.5) FROM filled WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_mean) THEN so2_mean END, (SELECT quantile_cont(so2_mean, 0.5) FROM filled WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)))) AS scale FROM filled
UNION ALL
SELECT 9 AS position, 'so2_1st_max_value' AS measure, (SELECT quantile_cont(so2_1st_max_value, 0.5) FROM filled WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)) AS median, avg(coalesce(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, (SELECT quantile_cont(so2_1st_max_value, 0.5) FROM filled WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, (SELECT quantile_cont(so2_1st_max_value, 0.5) FROM filled WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)))) AS scale FROM filled
UNION ALL
SELECT 10 AS position, 'so2_1st_max_hour' AS measure, (SELECT quantile_cont(so2_1st_max_hour, 0.5) FROM filled WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)) AS median, avg(coalesce(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, (SELECT quantile_cont(so2_1st_max_hour, 0.5) FROM filled WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, (SELECT quantile_cont(so2_1st_max_hour, 0.5) FROM filled WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)))) AS scale FROM filled
UNION ALL
SELECT 11 AS position, 'so2_aqi' AS measure, (SELECT quantile_cont(so2_aqi, 0.5) FROM filled WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)) AS median, avg(coalesce(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, (SELECT quantile_cont(so2_aqi, 0.5) FROM filled WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, (SELECT quantile_cont(so2_aqi, 0.5) FROM filled WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)))) AS scale FROM filled
UNION ALL
SELECT 12 AS position, 'no2_mean' AS measure, (SELECT quantile_cont(no2_mean, 0.5) FROM filled WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)) AS median, avg(coalesce(CASE WHEN isfinite(no2_mean) THEN no2_mean END, (SELECT quantile_cont(no2_mean, 0.5) FROM filled WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_mean) THEN no2_mean END, (SELECT quantile_cont(no2_mean, 0.5) FROM filled WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)))) AS scale FROM filled
UNION ALL
SELECT 13 AS position, 'no2_1st_max_value' AS measure, (SELECT quantile_cont(no2_1st_max_value, 0.5) FROM filled WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)) AS median, avg(coalesce(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, (SELECT quantile_cont(no2_1st_max_value, 0.5) FROM filled WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, (SELECT quantile_cont(no2_1st_max_value, 0.5) FROM filled WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)))) AS scale FROM filled
UNION ALL
SELECT 14 AS position, 'no2_1st_max_hour' AS measure, (SELECT quantile_cont(no2_1st_max_hour, 0.5) FROM filled WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)) AS median, avg(coalesce(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, (SELECT quantile_cont(no2_1st_max_hour, 0.5) FROM filled WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, (SELECT quantile_cont(no2_1st_max_hour, 0.5) FROM filled WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)))) AS scale FROM filled
UNION ALL
SELECT 15 AS position, 'no2_aqi' AS measure, (SELECT quantile_cont(no2_aqi, 0.5) FROM filled WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)) AS median, avg(coalesce(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, (SELECT quantile_cont(no2_aqi, 0.5) FROM filled WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, (SELECT quantile_cont(no2_aqi, 0.5) FROM filled WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)))) AS scale FROM filled
