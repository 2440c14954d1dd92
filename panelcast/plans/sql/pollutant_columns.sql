-- Panel columns selected as pollution drivers, with their position.
-- DuckDB reference over the raw tables registered as views under their own names.
SELECT column_name, CAST(position AS INTEGER) AS position
FROM (VALUES ('state_fips', 0), ('state_abbr', 1), ('state', 2), ('year', 3), ('aqi_median', 4), ('aqi_days', 5), ('pm25', 6), ('o3', 7), ('co', 8), ('no2', 9), ('unnamed_0', 10), ('o3_mean', 11), ('o3_1st_max_value', 12), ('o3_1st_max_hour', 13), ('o3_aqi', 14), ('co_mean', 15), ('co_1st_max_value', 16), ('co_1st_max_hour', 17), ('co_aqi', 18), ('so2_mean', 19), ('so2_1st_max_value', 20), ('so2_1st_max_hour', 21), ('so2_aqi', 22), ('no2_mean', 23), ('no2_1st_max_value', 24), ('no2_1st_max_hour', 25), ('no2_aqi', 26), ('cardio_rate', 27), ('resp_rate', 28)) t(column_name, position)
WHERE contains(lower(column_name), 'o3') OR contains(lower(column_name), 'no2') OR contains(lower(column_name), 'so2') OR contains(lower(column_name), 'co') OR contains(lower(column_name), 'pm')
