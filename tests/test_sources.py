"""Sources and sinks: GeoJSON, CSV layouts, decimal-comma text and the panel CSV round trip."""

import json

from pyspark.sql import functions as F

from helpers import assert_same, to_pandas
from panelcast.plans.reports import panel_csv_export
from panelcast.sources.geojson import boundary_features, scan_geojson
from panelcast.sources.tables import read_table


def test_geojson_features_read_by_name(spark, data_dir, scratch_dir):
    shapes = read_table(spark, data_dir, "region_shapes").orderBy("feature_id").collect()
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": r.feature_id, "properties": {"name": r.region_name}, "geometry": json.loads(r.geometry)}
            for r in shapes
        ],
    }
    with open(f"{scratch_dir}/regions.json", "w") as f:
        json.dump(collection, f)
    got = scan_geojson(spark, f"{scratch_dir}/regions.json").collect()
    assert sorted((r.feature_id, r.region_name) for r in got) == sorted((r.feature_id, r.region_name) for r in shapes)
    first = {r.feature_id: r.geometry for r in got}[shapes[0].feature_id]
    assert json.loads(first) == json.loads(shapes[0].geometry)


def test_panel_csv_round_trip(spark, data_dir, scratch_dir):
    from panelcast.plans.panel import panel_table

    panel = panel_table(spark, data_dir)
    back = panel_csv_export(panel, f"{scratch_dir}/panel_csv")
    assert back.schema == panel.schema or [f.dataType for f in back.schema] == [f.dataType for f in panel.schema]
    assert_same(back, to_pandas(panel))
    assert back.filter(F.col("state_fips").startswith("0")).count() == panel.filter(F.col("state_fips").startswith("0")).count()


def test_header_check_skips_or_fails(spark):
    import pytest

    from panelcast.plans.spine import header_check, require_columns

    # File names and header lines made up for the test.
    files = spark.createDataFrame(
        [("good.csv", " State ,County,YEAR,Days with AQI,Median AQI,PM2.5"), ("bad.csv", "State,County,Year,Median AQI")],
        "file_name string, header_line string",
    )
    report = {r.file_name: r for r in header_check(files).collect()}
    assert report["good.csv"].loaded and report["good.csv"].optional == ["pm2.5"]
    assert not report["bad.csv"].loaded and report["bad.csv"].missing == ["days with aqi"]
    assert [r.file_name for r in require_columns(header_check(files), "skip").collect()] == ["good.csv"]
    with pytest.raises(ValueError):
        require_columns(header_check(files), "fail")


def test_spine_from_raw_county_csv_files(spark, odd_dir, scratch_dir):
    import csv

    from panelcast.plans.spine import spine_from_csv_files, spine_from_tables

    files = read_table(spark, odd_dir, "aqi_files").collect()
    rows = to_pandas(read_table(spark, odd_dir, "aqi_county_year"))
    column_of = {
        "state": "state", "county": "county", "year": "year", "days with aqi": "days_with_aqi", "good days": "good_days",
        "moderate days": "moderate_days", "unhealthy days": "unhealthy_days", "max aqi": "max_aqi",
        "90th percentile aqi": "p90_aqi", "median aqi": "median_aqi", "pm2.5": "pm25", "ozone": "ozone", "co": "co", "no2": "no2",
    }
    paths = []
    for f in files:
        header = f.header_line.split(",")
        cols = [column_of[h.strip().lower()] for h in header]
        path = f"{scratch_dir}/{f.file_name}"
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            for rec in rows[rows["file_name"] == f.file_name][cols].itertuples(index=False):
                w.writerow(["NA" if (v is None or (isinstance(v, float) and v != v)) else v for v in rec])
        paths.append(path)
    got = spine_from_csv_files(spark, paths, read_table(spark, odd_dir, "region_codes"))
    assert_same(got, to_pandas(spine_from_tables(spark, odd_dir)))


def test_geojson_written_by_spark_reads_back(spark, data_dir, scratch_dir):
    import json

    from panelcast.sources.geojson import scan_geojson, write_geojson

    shapes = read_table(spark, data_dir, "region_shapes")
    write_geojson(shapes.repartition(3), f"{scratch_dir}/geo")
    back = {r.feature_id: (r.region_name, json.loads(r.geometry)) for r in scan_geojson(spark, f"{scratch_dir}/geo").collect()}
    orig = {r.feature_id: (r.region_name, json.loads(r.geometry)) for r in shapes.collect()}
    assert back == orig


def test_only_whole_feature_collections_count(spark):
    # Made-up files: two good ones, and texts that only begin like one.
    feature = '{"type":"Feature","id":7,"properties":{"name":"A\\u00e9"},"geometry":%s}'
    point = '{"type":"Point","coordinates":[1.5,2,9]}'
    group = '{"type":"GeometryCollection","bbox":[0,0,5,5],"geometries":[{"type":"LineString","bbox":[0,0,5,5],"coordinates":[[1,2],[3,4]]}]}'
    good = '{"features":[%s,%s,{"type":"Feature","properties":{"name":3}}],"type":"FeatureCollection"}' % (feature % point, feature % group)
    texts = {"good": good, "padded": f"\n {good}\n", "more": good + " xyz", "twice": good + good, "cut": good[:-1], "open": good + ',"x":1', "other": point, "empty": "", "list": f"[{good}]"}
    got = boundary_features(spark.createDataFrame(list(texts.items()), "file_name string, content string")).collect()
    assert sorted((r.file_name, r.feature_id, r.region_name, r.n_points, r.west, r.north) for r in got) == [
        (name, "7", "Aé", n, 1.0 + 0.5 * (n == 1), north) for name in ("good", "padded") for n, north in ((1, 2.0), (2, 4.0))
    ]
