"""The backtest: nothing later than the cut-off reaches a forecast, and errors count what was reported."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, to_pandas
from panelcast.plans.backtest import forecasts_as_of, later_rates, step_errors
from panelcast.plans.panel import load_tables

#: A network that trains in seconds.
SMALL = {"hidden1": 8, "hidden2": 6, "dense": 8, "epochs": 2}


def test_later_rows_change_no_forecast(spark, data_dir, scratch_dir):
    tables = load_tables(spark, data_dir)
    later = dict(tables)
    # Made-up later rows: every source goes on for years with other values.
    resp, cardio, county, readings = (tables[t] for t in ("resp_deaths", "cardio_deaths", "aqi_county_year", "pollution_readings"))
    later["resp_deaths"] = resp.where("year_id <= 2015").unionByName(resp.withColumn("year_id", F.col("year_id") + 16).withColumn("rate", F.lit(1e6)))
    later["cardio_deaths"] = cardio.unionByName(cardio.withColumn("year", F.lit("2016")).withColumn("data_value", F.lit("9999")))
    later["aqi_county_year"] = county.unionByName(county.withColumn("year", F.lit(2030)))
    later["pollution_readings"] = readings.unionByName(readings.withColumn("reading_date", F.lit("2017-01-01")).withColumn("no2_mean", F.lit(-5.0)))
    before = forecasts_as_of(spark, tables, 2015, f"{scratch_dir}/a", **SMALL)
    after = forecasts_as_of(spark, later, 2015, f"{scratch_dir}/b", **SMALL)
    assert before.where("forecast is not null").count() > 100
    assert_same(after, to_pandas(before))
    assert later_rates(tables, 2015).agg(F.min("step"), F.max("step")).first()[:] == (1, 5)


def test_errors_by_step(spark):
    # Two regions with a known truth, one without a last value, one without a forecast.
    forecasts = [("resp_rate", "01", 1, 10.0, 7.0), ("resp_rate", "02", 1, 4.0, 6.0), ("resp_rate", "03", 1, 4.0, None), ("resp_rate", "01", 2, 1.0, 7.0), ("cardio_rate", "01", 3, None, 5.0)]
    truth = [("resp_rate", "01", 1, 8.0), ("resp_rate", "02", 1, 5.0), ("resp_rate", "03", 1, 9.0), ("resp_rate", "01", 2, float("nan")), ("cardio_rate", "01", 3, 6.5)]
    got = step_errors(
        spark.createDataFrame(forecasts, "target string, state_fips string, step int, forecast double, last_value double"),
        spark.createDataFrame(truth, "target string, state_fips string, step int, truth double"),
    ).collect()
    rows = {(r.target, r.step): tuple(r[2:]) for r in got}
    assert len(got) == len(rows) == 10
    assert rows.pop(("resp_rate", 1)) == pytest.approx((2, 1.5, 1.0))
    assert rows.pop(("cardio_rate", 3)) == (1, None, 1.5)
    assert set(rows.values()) == {(0, None, None)}


def test_a_short_history_gives_no_forecast(spark, data_dir, scratch_dir):
    got = forecasts_as_of(spark, load_tables(spark, data_dir), 2008, f"{scratch_dir}/short", **SMALL)
    assert got.where("target = 'resp_rate'").count() > 0 and got.where("forecast is not null").count() == 0
