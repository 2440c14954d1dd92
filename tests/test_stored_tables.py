"""Tables that are built again, and the jobs that read files or written forecasts."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans.forecast import forecast_map_frames
from panelcast.plans.health import county_health_panel
from panelcast.sources.geojson import boundary_features
from panelcast.sources.store import read_stored, write_parquet


def test_a_rebuild_leaves_earlier_results_and_a_failed_one_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    first = write_parquet(spark.range(3), path)
    write_parquet(spark.range(5), path)
    assert first.count() == 3 and read_stored(spark, path).count() == 5
    with pytest.raises(Exception, match="made to fail"):
        write_parquet(spark.range(2).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert read_stored(spark, path).count() == 5


def test_named_features_with_their_extent(spark):
    # Made-up boundary files: one good, one cut off, one of another type.
    good = """{"type":"FeatureCollection","features":[
      {"id":7,"properties":{"name":"A\\u00e9"},"geometry":{"type":"Polygon","coordinates":[[[1,2],[3.5,-4],[1,2]]]}},
      {"type":"Feature","properties":{"name":"B"},"geometry":null},
      {"id":"x","properties":{"name":5},"geometry":null}, {"id":"y"}]}"""
    files = spark.createDataFrame([("a", good), ("b", good[:-5]), ("c", '{"type":"Feature"}'), ("d", "error")], "file_name string, content string")
    rows = {r.region_name: r for r in boundary_features(files).collect()}
    assert set(rows) == {"Aé", "B"}
    assert tuple(rows["Aé"])[4:] == (3, 1.0, 3.5, -4.0, 2.0) and rows["Aé"].feature_id == "7"
    assert rows["B"].geometry is None and rows["B"].n_points is None and rows["B"].west is None


def test_county_rates_beside_regional_pollution(spark):
    cardio = spark.createDataFrame([("7123", "2012", "300,5"), ("7123", "2012", "299,5"), ("41", "2012", "1"), ("99001", "2012", "1"), ("07123", "unknown", "1")], "locationid string, year string, data_value string")
    resp = spark.createDataFrame([(7123, 2012, 40.0), (7125, 2013, None), (None, 2012, 1.0)], "fips long, year_id int, rate double")
    codes = spark.createDataFrame([("x", "XX", "07"), ("y", "YY", "41")], "region_name string, region_abbr string, region_code string")
    pollution = spark.createDataFrame([("07", 2012, 1.0, 2.0, 3.0, 4.0)], "state_fips string, year int, o3_mean double, co_mean double, so2_mean double, no2_mean double")
    rows = sorted(tuple(r) for r in county_health_panel(cardio, resp, codes, pollution).collect())
    assert rows == [("07123", "07", 2012, 300.0, 40.0, 1.0, 2.0, 3.0, 4.0), ("07125", "07", 2013, None, None, None, None, None, None)]


def test_forecast_map_has_one_range_for_each_outcome(spark):
    forecasts = spark.createDataFrame([("01", "AA", "Ann", 2024, 5.0, 50.0), ("01", "AA", "Ann", 2025, 7.0, None), ("02", "BB", "bob", 2024, 1.0, 90.0)],
                                      "state_fips string, state_abbr string, state string, year int, pred_resp_rate double, pred_cardio_rate double")
    shapes = spark.createDataFrame([("9", "Ann"), ("10", "Ann"), ("3", "Bob")], "feature_id string, region_name string")
    rows = forecast_map_frames(forecasts, shapes).orderBy("state", "year").collect()
    assert [r.feature_ids for r in rows] == [["10", "9"], ["10", "9"], []]
    assert {tuple(r)[6:] for r in rows} == {(1.0, 7.0, 50.0, 90.0)}
