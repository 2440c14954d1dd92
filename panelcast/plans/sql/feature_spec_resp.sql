-- Respiratory feature spec: ordered features with repair median, mean and population scale.
-- DuckDB reference over the raw tables registered as views under their own names.
WITH panel AS (
WITH loaded AS (
    SELECT file_name,
           list_contains(h, 'pm2.5') AS has_pm25, list_contains(h, 'ozone') AS has_ozone,
           list_contains(h, 'co') AS has_co, list_contains(h, 'no2') AS has_no2
    FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) AS h FROM aqi_files)
    WHERE list_contains(h, 'state') AND list_contains(h, 'year')
      AND list_contains(h, 'median aqi') AND list_contains(h, 'days with aqi')
),
spine AS (
    SELECT coalesce(r.region_code, '00') AS state_fips, coalesce(r.region_abbr, 'NA') AS state_abbr,
           g.state, g.year, g.aqi_median, g.aqi_days, g.pm25, g.o3, g.co, g.no2
    FROM (
        SELECT a.file_name, a.state, a.year,
               avg(a.median_aqi) AS aqi_median, avg(a.days_with_aqi) AS aqi_days,
               CASE WHEN bool_and(l.has_pm25) THEN avg(a.pm25) END AS pm25,
               CASE WHEN bool_and(l.has_ozone) THEN avg(a.ozone) END AS o3,
               CASE WHEN bool_and(l.has_co) THEN avg(a.co) END AS co,
               CASE WHEN bool_and(l.has_no2) THEN avg(a.no2) END AS no2
        FROM aqi_county_year a JOIN loaded l USING (file_name)
        GROUP BY a.file_name, a.state, a.year
    ) g LEFT JOIN region_codes r ON lower(g.state) = r.region_name
),
names AS (
    SELECT region_name AS name, region_code AS state_fips FROM region_codes
    UNION ALL
    SELECT DISTINCT lower(a.state) AS name, '00' AS state_fips
    FROM aqi_county_year a JOIN loaded l USING (file_name)
    WHERE lower(a.state) NOT IN (SELECT region_name FROM region_codes)
),
pollution AS (
    SELECT n.state_fips, year(try_strptime(p.reading_date, '%Y-%m-%d')) AS year,
           avg(CAST(p.row_index AS DOUBLE)) AS unnamed_0,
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
    FROM pollution_readings p JOIN names n ON lower(p.state) = n.name
    WHERE regexp_full_match(p.reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(p.reading_date, '%Y-%m-%d') IS NOT NULL
    GROUP BY 1, 2
),
cardio AS (
    SELECT state_fips, year, avg(rate) AS cardio_rate
    FROM (
        SELECT substr(lpad(locationid, CAST(greatest(length(locationid), 5) AS INTEGER), '0'), 1, 2) AS state_fips,
               CAST(nullif(regexp_extract(year, '([0-9]{4})', 1), '') AS INTEGER) AS year,
               TRY_CAST(nullif(regexp_extract(replace(data_value, ',', '.'), '([0-9]+\.?[0-9]*)', 1), '') AS DOUBLE) AS rate
        FROM cardio_deaths
    )
    WHERE year IS NOT NULL
    GROUP BY state_fips, year
),
resp AS (
    SELECT lpad(CAST(fips AS VARCHAR), CAST(greatest(length(CAST(fips AS VARCHAR)), 2) AS INTEGER), '0') AS state_fips,
           year_id AS year,
           avg(CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS resp_rate
    FROM resp_deaths
    WHERE fips IS NOT NULL
    GROUP BY 1, 2
),
merged AS (
    SELECT state_fips, year, min(state_abbr) AS state_abbr, min(state) AS state,
           avg(aqi_median) AS aqi_median,
           avg(aqi_days) AS aqi_days,
           avg(pm25) AS pm25,
           avg(o3) AS o3,
           avg(co) AS co,
           avg(no2) AS no2
    FROM spine GROUP BY state_fips, year
),
joined AS (
    SELECT m.state_fips, m.state_abbr, m.state, m.year, m.aqi_median, m.aqi_days, m.pm25, m.o3, m.co, m.no2,
           p.unnamed_0, p.o3_mean, p.o3_1st_max_value, p.o3_1st_max_hour, p.o3_aqi, p.co_mean, p.co_1st_max_value, p.co_1st_max_hour, p.co_aqi, p.so2_mean, p.so2_1st_max_value, p.so2_1st_max_hour, p.so2_aqi, p.no2_mean, p.no2_1st_max_value, p.no2_1st_max_hour, p.no2_aqi,
           c.cardio_rate, r.resp_rate
    FROM merged m
    LEFT JOIN pollution p USING (state_fips, year)
    LEFT JOIN cardio c USING (state_fips, year)
    LEFT JOIN resp r USING (state_fips, year)
    WHERE m.state_fips <> '00'
)
SELECT state_fips,
       coalesce(last_value(state_abbr IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(state_abbr IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS state_abbr,
       coalesce(last_value(state IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(state IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS state,
       year,
       coalesce(last_value(aqi_median IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(aqi_median IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS aqi_median,
       coalesce(last_value(aqi_days IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(aqi_days IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS aqi_days,
       coalesce(last_value(pm25 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(pm25 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS pm25,
       coalesce(last_value(o3 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(o3 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3,
       coalesce(last_value(co IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(co IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co,
       coalesce(last_value(no2 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(no2 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2,
       coalesce(last_value(unnamed_0 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(unnamed_0 IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS unnamed_0,
       coalesce(last_value(o3_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(o3_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_mean,
       coalesce(last_value(o3_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(o3_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_1st_max_value,
       coalesce(last_value(o3_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(o3_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_1st_max_hour,
       coalesce(last_value(o3_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(o3_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS o3_aqi,
       coalesce(last_value(co_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(co_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_mean,
       coalesce(last_value(co_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(co_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_1st_max_value,
       coalesce(last_value(co_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(co_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_1st_max_hour,
       coalesce(last_value(co_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(co_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS co_aqi,
       coalesce(last_value(so2_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(so2_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_mean,
       coalesce(last_value(so2_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(so2_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_1st_max_value,
       coalesce(last_value(so2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(so2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_1st_max_hour,
       coalesce(last_value(so2_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(so2_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS so2_aqi,
       coalesce(last_value(no2_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(no2_mean IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_mean,
       coalesce(last_value(no2_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(no2_1st_max_value IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_1st_max_value,
       coalesce(last_value(no2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(no2_1st_max_hour IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_1st_max_hour,
       coalesce(last_value(no2_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(no2_aqi IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS no2_aqi,
       coalesce(last_value(cardio_rate IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(cardio_rate IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cardio_rate,
       coalesce(last_value(resp_rate IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(resp_rate IGNORE NULLS) OVER (PARTITION BY state_fips ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS resp_rate
FROM joined
), kept AS (SELECT * FROM panel WHERE resp_rate IS NOT NULL)
, stats AS (
SELECT 0 AS cand, 'aqi_median' AS feature, (SELECT median(aqi_median) FROM kept WHERE aqi_median IS NOT NULL AND NOT isnan(aqi_median)) AS median,
       avg(coalesce(CASE WHEN isfinite(aqi_median) THEN aqi_median END, (SELECT median(aqi_median) FROM kept WHERE aqi_median IS NOT NULL AND NOT isnan(aqi_median)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(aqi_median) THEN aqi_median END, (SELECT median(aqi_median) FROM kept WHERE aqi_median IS NOT NULL AND NOT isnan(aqi_median)))) AS scale, min(coalesce(CASE WHEN isfinite(aqi_median) THEN aqi_median END, (SELECT median(aqi_median) FROM kept WHERE aqi_median IS NOT NULL AND NOT isnan(aqi_median)))) AS lo, max(coalesce(CASE WHEN isfinite(aqi_median) THEN aqi_median END, (SELECT median(aqi_median) FROM kept WHERE aqi_median IS NOT NULL AND NOT isnan(aqi_median)))) AS hi FROM kept
UNION ALL
SELECT 1 AS cand, 'aqi_days' AS feature, (SELECT median(aqi_days) FROM kept WHERE aqi_days IS NOT NULL AND NOT isnan(aqi_days)) AS median,
       avg(coalesce(CASE WHEN isfinite(aqi_days) THEN aqi_days END, (SELECT median(aqi_days) FROM kept WHERE aqi_days IS NOT NULL AND NOT isnan(aqi_days)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(aqi_days) THEN aqi_days END, (SELECT median(aqi_days) FROM kept WHERE aqi_days IS NOT NULL AND NOT isnan(aqi_days)))) AS scale, min(coalesce(CASE WHEN isfinite(aqi_days) THEN aqi_days END, (SELECT median(aqi_days) FROM kept WHERE aqi_days IS NOT NULL AND NOT isnan(aqi_days)))) AS lo, max(coalesce(CASE WHEN isfinite(aqi_days) THEN aqi_days END, (SELECT median(aqi_days) FROM kept WHERE aqi_days IS NOT NULL AND NOT isnan(aqi_days)))) AS hi FROM kept
UNION ALL
SELECT 2 AS cand, 'pm25' AS feature, (SELECT median(pm25) FROM kept WHERE pm25 IS NOT NULL AND NOT isnan(pm25)) AS median,
       avg(coalesce(CASE WHEN isfinite(pm25) THEN pm25 END, (SELECT median(pm25) FROM kept WHERE pm25 IS NOT NULL AND NOT isnan(pm25)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(pm25) THEN pm25 END, (SELECT median(pm25) FROM kept WHERE pm25 IS NOT NULL AND NOT isnan(pm25)))) AS scale, min(coalesce(CASE WHEN isfinite(pm25) THEN pm25 END, (SELECT median(pm25) FROM kept WHERE pm25 IS NOT NULL AND NOT isnan(pm25)))) AS lo, max(coalesce(CASE WHEN isfinite(pm25) THEN pm25 END, (SELECT median(pm25) FROM kept WHERE pm25 IS NOT NULL AND NOT isnan(pm25)))) AS hi FROM kept
UNION ALL
SELECT 3 AS cand, 'o3' AS feature, (SELECT median(o3) FROM kept WHERE o3 IS NOT NULL AND NOT isnan(o3)) AS median,
       avg(coalesce(CASE WHEN isfinite(o3) THEN o3 END, (SELECT median(o3) FROM kept WHERE o3 IS NOT NULL AND NOT isnan(o3)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3) THEN o3 END, (SELECT median(o3) FROM kept WHERE o3 IS NOT NULL AND NOT isnan(o3)))) AS scale, min(coalesce(CASE WHEN isfinite(o3) THEN o3 END, (SELECT median(o3) FROM kept WHERE o3 IS NOT NULL AND NOT isnan(o3)))) AS lo, max(coalesce(CASE WHEN isfinite(o3) THEN o3 END, (SELECT median(o3) FROM kept WHERE o3 IS NOT NULL AND NOT isnan(o3)))) AS hi FROM kept
UNION ALL
SELECT 4 AS cand, 'co' AS feature, (SELECT median(co) FROM kept WHERE co IS NOT NULL AND NOT isnan(co)) AS median,
       avg(coalesce(CASE WHEN isfinite(co) THEN co END, (SELECT median(co) FROM kept WHERE co IS NOT NULL AND NOT isnan(co)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co) THEN co END, (SELECT median(co) FROM kept WHERE co IS NOT NULL AND NOT isnan(co)))) AS scale, min(coalesce(CASE WHEN isfinite(co) THEN co END, (SELECT median(co) FROM kept WHERE co IS NOT NULL AND NOT isnan(co)))) AS lo, max(coalesce(CASE WHEN isfinite(co) THEN co END, (SELECT median(co) FROM kept WHERE co IS NOT NULL AND NOT isnan(co)))) AS hi FROM kept
UNION ALL
SELECT 5 AS cand, 'no2' AS feature, (SELECT median(no2) FROM kept WHERE no2 IS NOT NULL AND NOT isnan(no2)) AS median,
       avg(coalesce(CASE WHEN isfinite(no2) THEN no2 END, (SELECT median(no2) FROM kept WHERE no2 IS NOT NULL AND NOT isnan(no2)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2) THEN no2 END, (SELECT median(no2) FROM kept WHERE no2 IS NOT NULL AND NOT isnan(no2)))) AS scale, min(coalesce(CASE WHEN isfinite(no2) THEN no2 END, (SELECT median(no2) FROM kept WHERE no2 IS NOT NULL AND NOT isnan(no2)))) AS lo, max(coalesce(CASE WHEN isfinite(no2) THEN no2 END, (SELECT median(no2) FROM kept WHERE no2 IS NOT NULL AND NOT isnan(no2)))) AS hi FROM kept
UNION ALL
SELECT 6 AS cand, 'unnamed_0' AS feature, (SELECT median(unnamed_0) FROM kept WHERE unnamed_0 IS NOT NULL AND NOT isnan(unnamed_0)) AS median,
       avg(coalesce(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, (SELECT median(unnamed_0) FROM kept WHERE unnamed_0 IS NOT NULL AND NOT isnan(unnamed_0)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, (SELECT median(unnamed_0) FROM kept WHERE unnamed_0 IS NOT NULL AND NOT isnan(unnamed_0)))) AS scale, min(coalesce(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, (SELECT median(unnamed_0) FROM kept WHERE unnamed_0 IS NOT NULL AND NOT isnan(unnamed_0)))) AS lo, max(coalesce(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, (SELECT median(unnamed_0) FROM kept WHERE unnamed_0 IS NOT NULL AND NOT isnan(unnamed_0)))) AS hi FROM kept
UNION ALL
SELECT 7 AS cand, 'o3_mean' AS feature, (SELECT median(o3_mean) FROM kept WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)) AS median,
       avg(coalesce(CASE WHEN isfinite(o3_mean) THEN o3_mean END, (SELECT median(o3_mean) FROM kept WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_mean) THEN o3_mean END, (SELECT median(o3_mean) FROM kept WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)))) AS scale, min(coalesce(CASE WHEN isfinite(o3_mean) THEN o3_mean END, (SELECT median(o3_mean) FROM kept WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)))) AS lo, max(coalesce(CASE WHEN isfinite(o3_mean) THEN o3_mean END, (SELECT median(o3_mean) FROM kept WHERE o3_mean IS NOT NULL AND NOT isnan(o3_mean)))) AS hi FROM kept
UNION ALL
SELECT 8 AS cand, 'o3_1st_max_value' AS feature, (SELECT median(o3_1st_max_value) FROM kept WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)) AS median,
       avg(coalesce(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, (SELECT median(o3_1st_max_value) FROM kept WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, (SELECT median(o3_1st_max_value) FROM kept WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)))) AS scale, min(coalesce(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, (SELECT median(o3_1st_max_value) FROM kept WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)))) AS lo, max(coalesce(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, (SELECT median(o3_1st_max_value) FROM kept WHERE o3_1st_max_value IS NOT NULL AND NOT isnan(o3_1st_max_value)))) AS hi FROM kept
UNION ALL
SELECT 9 AS cand, 'o3_1st_max_hour' AS feature, (SELECT median(o3_1st_max_hour) FROM kept WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)) AS median,
       avg(coalesce(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, (SELECT median(o3_1st_max_hour) FROM kept WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, (SELECT median(o3_1st_max_hour) FROM kept WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)))) AS scale, min(coalesce(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, (SELECT median(o3_1st_max_hour) FROM kept WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)))) AS lo, max(coalesce(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, (SELECT median(o3_1st_max_hour) FROM kept WHERE o3_1st_max_hour IS NOT NULL AND NOT isnan(o3_1st_max_hour)))) AS hi FROM kept
UNION ALL
SELECT 10 AS cand, 'o3_aqi' AS feature, (SELECT median(o3_aqi) FROM kept WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)) AS median,
       avg(coalesce(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, (SELECT median(o3_aqi) FROM kept WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, (SELECT median(o3_aqi) FROM kept WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)))) AS scale, min(coalesce(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, (SELECT median(o3_aqi) FROM kept WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)))) AS lo, max(coalesce(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, (SELECT median(o3_aqi) FROM kept WHERE o3_aqi IS NOT NULL AND NOT isnan(o3_aqi)))) AS hi FROM kept
UNION ALL
SELECT 11 AS cand, 'co_mean' AS feature, (SELECT median(co_mean) FROM kept WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)) AS median,
       avg(coalesce(CASE WHEN isfinite(co_mean) THEN co_mean END, (SELECT median(co_mean) FROM kept WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_mean) THEN co_mean END, (SELECT median(co_mean) FROM kept WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)))) AS scale, min(coalesce(CASE WHEN isfinite(co_mean) THEN co_mean END, (SELECT median(co_mean) FROM kept WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)))) AS lo, max(coalesce(CASE WHEN isfinite(co_mean) THEN co_mean END, (SELECT median(co_mean) FROM kept WHERE co_mean IS NOT NULL AND NOT isnan(co_mean)))) AS hi FROM kept
UNION ALL
SELECT 12 AS cand, 'co_1st_max_value' AS feature, (SELECT median(co_1st_max_value) FROM kept WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)) AS median,
       avg(coalesce(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, (SELECT median(co_1st_max_value) FROM kept WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, (SELECT median(co_1st_max_value) FROM kept WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)))) AS scale, min(coalesce(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, (SELECT median(co_1st_max_value) FROM kept WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)))) AS lo, max(coalesce(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, (SELECT median(co_1st_max_value) FROM kept WHERE co_1st_max_value IS NOT NULL AND NOT isnan(co_1st_max_value)))) AS hi FROM kept
UNION ALL
SELECT 13 AS cand, 'co_1st_max_hour' AS feature, (SELECT median(co_1st_max_hour) FROM kept WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)) AS median,
       avg(coalesce(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, (SELECT median(co_1st_max_hour) FROM kept WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, (SELECT median(co_1st_max_hour) FROM kept WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)))) AS scale, min(coalesce(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, (SELECT median(co_1st_max_hour) FROM kept WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)))) AS lo, max(coalesce(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, (SELECT median(co_1st_max_hour) FROM kept WHERE co_1st_max_hour IS NOT NULL AND NOT isnan(co_1st_max_hour)))) AS hi FROM kept
UNION ALL
SELECT 14 AS cand, 'co_aqi' AS feature, (SELECT median(co_aqi) FROM kept WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)) AS median,
       avg(coalesce(CASE WHEN isfinite(co_aqi) THEN co_aqi END, (SELECT median(co_aqi) FROM kept WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(co_aqi) THEN co_aqi END, (SELECT median(co_aqi) FROM kept WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)))) AS scale, min(coalesce(CASE WHEN isfinite(co_aqi) THEN co_aqi END, (SELECT median(co_aqi) FROM kept WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)))) AS lo, max(coalesce(CASE WHEN isfinite(co_aqi) THEN co_aqi END, (SELECT median(co_aqi) FROM kept WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi)))) AS hi FROM kept
UNION ALL
SELECT 15 AS cand, 'so2_mean' AS feature, (SELECT median(so2_mean) FROM kept WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)) AS median,
       avg(coalesce(CASE WHEN isfinite(so2_mean) THEN so2_mean END, (SELECT median(so2_mean) FROM kept WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_mean) THEN so2_mean END, (SELECT median(so2_mean) FROM kept WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)))) AS scale, min(coalesce(CASE WHEN isfinite(so2_mean) THEN so2_mean END, (SELECT median(so2_mean) FROM kept WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)))) AS lo, max(coalesce(CASE WHEN isfinite(so2_mean) THEN so2_mean END, (SELECT median(so2_mean) FROM kept WHERE so2_mean IS NOT NULL AND NOT isnan(so2_mean)))) AS hi FROM kept
UNION ALL
SELECT 16 AS cand, 'so2_1st_max_value' AS feature, (SELECT median(so2_1st_max_value) FROM kept WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)) AS median,
       avg(coalesce(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, (SELECT median(so2_1st_max_value) FROM kept WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, (SELECT median(so2_1st_max_value) FROM kept WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)))) AS scale, min(coalesce(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, (SELECT median(so2_1st_max_value) FROM kept WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)))) AS lo, max(coalesce(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, (SELECT median(so2_1st_max_value) FROM kept WHERE so2_1st_max_value IS NOT NULL AND NOT isnan(so2_1st_max_value)))) AS hi FROM kept
UNION ALL
SELECT 17 AS cand, 'so2_1st_max_hour' AS feature, (SELECT median(so2_1st_max_hour) FROM kept WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)) AS median,
       avg(coalesce(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, (SELECT median(so2_1st_max_hour) FROM kept WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, (SELECT median(so2_1st_max_hour) FROM kept WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)))) AS scale, min(coalesce(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, (SELECT median(so2_1st_max_hour) FROM kept WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)))) AS lo, max(coalesce(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, (SELECT median(so2_1st_max_hour) FROM kept WHERE so2_1st_max_hour IS NOT NULL AND NOT isnan(so2_1st_max_hour)))) AS hi FROM kept
UNION ALL
SELECT 18 AS cand, 'so2_aqi' AS feature, (SELECT median(so2_aqi) FROM kept WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)) AS median,
       avg(coalesce(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, (SELECT median(so2_aqi) FROM kept WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, (SELECT median(so2_aqi) FROM kept WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)))) AS scale, min(coalesce(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, (SELECT median(so2_aqi) FROM kept WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)))) AS lo, max(coalesce(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, (SELECT median(so2_aqi) FROM kept WHERE so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)))) AS hi FROM kept
UNION ALL
SELECT 19 AS cand, 'no2_mean' AS feature, (SELECT median(no2_mean) FROM kept WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)) AS median,
       avg(coalesce(CASE WHEN isfinite(no2_mean) THEN no2_mean END, (SELECT median(no2_mean) FROM kept WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_mean) THEN no2_mean END, (SELECT median(no2_mean) FROM kept WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)))) AS scale, min(coalesce(CASE WHEN isfinite(no2_mean) THEN no2_mean END, (SELECT median(no2_mean) FROM kept WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)))) AS lo, max(coalesce(CASE WHEN isfinite(no2_mean) THEN no2_mean END, (SELECT median(no2_mean) FROM kept WHERE no2_mean IS NOT NULL AND NOT isnan(no2_mean)))) AS hi FROM kept
UNION ALL
SELECT 20 AS cand, 'no2_1st_max_value' AS feature, (SELECT median(no2_1st_max_value) FROM kept WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)) AS median,
       avg(coalesce(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, (SELECT median(no2_1st_max_value) FROM kept WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, (SELECT median(no2_1st_max_value) FROM kept WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)))) AS scale, min(coalesce(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, (SELECT median(no2_1st_max_value) FROM kept WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)))) AS lo, max(coalesce(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, (SELECT median(no2_1st_max_value) FROM kept WHERE no2_1st_max_value IS NOT NULL AND NOT isnan(no2_1st_max_value)))) AS hi FROM kept
UNION ALL
SELECT 21 AS cand, 'no2_1st_max_hour' AS feature, (SELECT median(no2_1st_max_hour) FROM kept WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)) AS median,
       avg(coalesce(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, (SELECT median(no2_1st_max_hour) FROM kept WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, (SELECT median(no2_1st_max_hour) FROM kept WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)))) AS scale, min(coalesce(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, (SELECT median(no2_1st_max_hour) FROM kept WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)))) AS lo, max(coalesce(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, (SELECT median(no2_1st_max_hour) FROM kept WHERE no2_1st_max_hour IS NOT NULL AND NOT isnan(no2_1st_max_hour)))) AS hi FROM kept
UNION ALL
SELECT 22 AS cand, 'no2_aqi' AS feature, (SELECT median(no2_aqi) FROM kept WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)) AS median,
       avg(coalesce(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, (SELECT median(no2_aqi) FROM kept WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, (SELECT median(no2_aqi) FROM kept WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)))) AS scale, min(coalesce(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, (SELECT median(no2_aqi) FROM kept WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)))) AS lo, max(coalesce(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, (SELECT median(no2_aqi) FROM kept WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)))) AS hi FROM kept
UNION ALL
SELECT 23 AS cand, 'cardio_rate' AS feature, (SELECT median(cardio_rate) FROM kept WHERE cardio_rate IS NOT NULL AND NOT isnan(cardio_rate)) AS median,
       avg(coalesce(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, (SELECT median(cardio_rate) FROM kept WHERE cardio_rate IS NOT NULL AND NOT isnan(cardio_rate)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, (SELECT median(cardio_rate) FROM kept WHERE cardio_rate IS NOT NULL AND NOT isnan(cardio_rate)))) AS scale, min(coalesce(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, (SELECT median(cardio_rate) FROM kept WHERE cardio_rate IS NOT NULL AND NOT isnan(cardio_rate)))) AS lo, max(coalesce(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, (SELECT median(cardio_rate) FROM kept WHERE cardio_rate IS NOT NULL AND NOT isnan(cardio_rate)))) AS hi FROM kept
UNION ALL
SELECT 24 AS cand, 'resp_rate' AS feature, (SELECT median(resp_rate) FROM kept WHERE resp_rate IS NOT NULL AND NOT isnan(resp_rate)) AS median,
       avg(coalesce(CASE WHEN isfinite(resp_rate) THEN resp_rate END, (SELECT median(resp_rate) FROM kept WHERE resp_rate IS NOT NULL AND NOT isnan(resp_rate)))) AS mean, stddev_pop(coalesce(CASE WHEN isfinite(resp_rate) THEN resp_rate END, (SELECT median(resp_rate) FROM kept WHERE resp_rate IS NOT NULL AND NOT isnan(resp_rate)))) AS scale, min(coalesce(CASE WHEN isfinite(resp_rate) THEN resp_rate END, (SELECT median(resp_rate) FROM kept WHERE resp_rate IS NOT NULL AND NOT isnan(resp_rate)))) AS lo, max(coalesce(CASE WHEN isfinite(resp_rate) THEN resp_rate END, (SELECT median(resp_rate) FROM kept WHERE resp_rate IS NOT NULL AND NOT isnan(resp_rate)))) AS hi FROM kept
)
SELECT CAST(row_number() OVER (ORDER BY cand) - 1 AS INTEGER) AS position, feature, median, mean, scale
FROM stats WHERE median IS NOT NULL AND lo < hi
