-- Pollutant family of every panel column by ordered substring rules.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT column_name,
       CASE WHEN contains(lower(column_name), 'o3') THEN 'O₃ (Ozone)'
            WHEN contains(lower(column_name), 'no2') THEN 'NO₂ (Nitrogen Dioxide)'
            WHEN contains(lower(column_name), 'so2') THEN 'SO₂ (Sulfur Dioxide)'
            WHEN contains(lower(column_name), 'co') THEN 'CO (Carbon Monoxide)'
            ELSE column_name END AS family
FROM (VALUES ('state_fips'), ('state_abbr'), ('state'), ('year'), ('aqi_median'), ('aqi_days'), ('pm25'), ('o3'), ('co'), ('no2'), ('unnamed_0'), ('o3_mean'), ('o3_1st_max_value'), ('o3_1st_max_hour'), ('o3_aqi'), ('co_mean'), ('co_1st_max_value'), ('co_1st_max_hour'), ('co_aqi'), ('so2_mean'), ('so2_1st_max_value'), ('so2_1st_max_hour'), ('so2_aqi'), ('no2_mean'), ('no2_1st_max_value'), ('no2_1st_max_hour'), ('no2_aqi'), ('cardio_rate'), ('resp_rate')) t(column_name)
