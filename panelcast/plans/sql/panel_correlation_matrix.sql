-- Pairwise correlation of all numeric panel columns, in long form.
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
)
SELECT 'year' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'year' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(year) THEN year END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(year) THEN year END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(year) THEN year END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(year) THEN year END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_median' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(aqi_median) THEN aqi_median END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(aqi_median) THEN aqi_median END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'aqi_days' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(aqi_days) THEN aqi_days END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(aqi_days) THEN aqi_days END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'pm25' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(pm25) THEN pm25 END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(pm25) THEN pm25 END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(pm25) THEN pm25 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3) THEN o3 END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3) THEN o3 END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3) THEN o3 END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'co' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co) THEN co END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co) THEN co END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co) THEN co END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co) THEN co END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'no2' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2) THEN no2 END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2) THEN no2 END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2) THEN no2 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'unnamed_0' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_mean' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_mean) THEN o3_mean END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_mean) THEN o3_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_value' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_1st_max_hour' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'o3_aqi' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(o3_aqi) THEN o3_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_mean' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_mean) THEN co_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_mean) THEN co_mean END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_mean) THEN co_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_value' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_1st_max_hour' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'co_aqi' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_aqi) THEN co_aqi END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(co_aqi) THEN co_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_mean' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_mean) THEN so2_mean END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_mean) THEN so2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_value' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_1st_max_hour' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'so2_aqi' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(so2_aqi) THEN so2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_mean' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_mean) THEN no2_mean END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_mean) THEN no2_mean END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_value' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_1st_max_hour' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'no2_aqi' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(no2_aqi) THEN no2_aqi END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN 1.0 END AS r FROM panel
UNION ALL
SELECT 'cardio_rate' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) * regr_syy(CASE WHEN isfinite(resp_rate) THEN resp_rate END, CASE WHEN isfinite(cardio_rate) THEN cardio_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'year' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) AND min(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL) < max(CASE WHEN isfinite(year) THEN year END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(year) THEN year END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(year) THEN year END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'aqi_median' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL) < max(CASE WHEN isfinite(aqi_median) THEN aqi_median END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_median) THEN aqi_median END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(aqi_median) THEN aqi_median END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'aqi_days' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) AND min(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL) < max(CASE WHEN isfinite(aqi_days) THEN aqi_days END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(aqi_days) THEN aqi_days END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(aqi_days) THEN aqi_days END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'pm25' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) AND min(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL) < max(CASE WHEN isfinite(pm25) THEN pm25 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(pm25) THEN pm25 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(pm25) THEN pm25 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'o3' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) AND min(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL) < max(CASE WHEN isfinite(o3) THEN o3 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3) THEN o3 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(o3) THEN o3 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'co' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) AND min(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL) < max(CASE WHEN isfinite(co) THEN co END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co) THEN co END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(co) THEN co END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'no2' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) AND min(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL) < max(CASE WHEN isfinite(no2) THEN no2 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2) THEN no2 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(no2) THEN no2 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'unnamed_0' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) AND min(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL) < max(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(unnamed_0) THEN unnamed_0 END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'o3_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) AND min(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL) < max(CASE WHEN isfinite(o3_mean) THEN o3_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_mean) THEN o3_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(o3_mean) THEN o3_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'o3_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(o3_1st_max_value) THEN o3_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'o3_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(o3_1st_max_hour) THEN o3_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'o3_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL) < max(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(o3_aqi) THEN o3_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(o3_aqi) THEN o3_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'co_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) AND min(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL) < max(CASE WHEN isfinite(co_mean) THEN co_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_mean) THEN co_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(co_mean) THEN co_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'co_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(co_1st_max_value) THEN co_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'co_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(co_1st_max_hour) THEN co_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'co_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL) < max(CASE WHEN isfinite(co_aqi) THEN co_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(co_aqi) THEN co_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(co_aqi) THEN co_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'so2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL) < max(CASE WHEN isfinite(so2_mean) THEN so2_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_mean) THEN so2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(so2_mean) THEN so2_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'so2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(so2_1st_max_value) THEN so2_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'so2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(so2_1st_max_hour) THEN so2_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'so2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(so2_aqi) THEN so2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(so2_aqi) THEN so2_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'no2_mean' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) AND min(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL) < max(CASE WHEN isfinite(no2_mean) THEN no2_mean END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_mean) THEN no2_mean END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(no2_mean) THEN no2_mean END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'no2_1st_max_value' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(no2_1st_max_value) THEN no2_1st_max_value END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'no2_1st_max_hour' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) AND min(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL) < max(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(no2_1st_max_hour) THEN no2_1st_max_hour END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'no2_aqi' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) AND min(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL) < max(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(no2_aqi) THEN no2_aqi END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(no2_aqi) THEN no2_aqi END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'cardio_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) AND min(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL) < max(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(cardio_rate) THEN cardio_rate END IS NOT NULL)) THEN greatest(-1.0, least(1.0, regr_sxy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) / sqrt(regr_sxx(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(resp_rate) THEN resp_rate END) * regr_syy(CASE WHEN isfinite(cardio_rate) THEN cardio_rate END, CASE WHEN isfinite(resp_rate) THEN resp_rate END)))) END AS r FROM panel
UNION ALL
SELECT 'resp_rate' AS a, 'resp_rate' AS b, CASE WHEN (count(*) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) >= 2 AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) AND min(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL) < max(CASE WHEN isfinite(resp_rate) THEN resp_rate END) FILTER (WHERE CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL AND CASE WHEN isfinite(resp_rate) THEN resp_rate END IS NOT NULL)) THEN 1.0 END AS r FROM panel
