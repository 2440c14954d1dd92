"""Column builders on hand-made edge rows."""

import math

from pyspark.sql import functions as F

from panelcast.functions import (
    classify_by_substring,
    date_status,
    effect_sentence,
    effect_size,
    iso_date,
    lead_year,
    pad_code,
    parent_code,
    parse_dirty_number,
    year_from_text,
)


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pad_code_never_cuts(spark):
    assert col_values(spark, ["1", "39", "1001"], lambda c: pad_code(c, 2)) == ["01", "39", "1001"]


def test_parent_code(spark):
    assert col_values(spark, ["1001", "39035", "6", "US", "41"], lambda c: parent_code(c, 5, 2)) == ["01", "39", "00", "00", "00"]


def test_year_from_text(spark):
    assert col_values(spark, ["2015", "2010-2019", "unknown", None], year_from_text) == [2015, 2010, None, None]


def test_parse_dirty_number(spark):
    got = col_values(spark, ["12,5", "-12.5", "1.234,5", "1e-05", "none", " 441.0 ", "", None, "4.3e-02"], parse_dirty_number)
    assert got == [12.5, 12.5, 1.234, 1.0, None, 441.0, None, None, 4.3]


def test_iso_date_is_strict(spark):
    values = ["2010-03-04", "2010-13-45", "junk", "2011-02-29", "2012-3-07", "", None, "00/00/0000"]
    got = col_values(spark, values, lambda c: F.year(iso_date(c)))
    assert got == [2010, None, None, None, None, None, None, None]
    assert col_values(spark, values, date_status) == ["valid", "invalid", "invalid", "invalid", "invalid", "invalid", "null", "invalid"]


def test_lead_year(spark):
    assert col_values(spark, ["2011-14-33", "n/a", "00/00/0000", None, "1999"], lead_year) == [2011, None, None, None, 1999]


def test_family_rules_are_ordered_and_loose(spark):
    got = col_values(spark, ["NO2_aqi", "county", "pm25", "o3_mean", "so2_aqi", "co_mean"], classify_by_substring)
    assert got == ["NO₂ (Nitrogen Dioxide)", "CO (Carbon Monoxide)", "pm25", "O₃ (Ozone)", "SO₂ (Sulfur Dioxide)", "CO (Carbon Monoxide)"]


def test_effect_size_and_sentence(spark):
    df = spark.createDataFrame([(0.0,), (-3.12,), (None,), (0.125,)], "change double")
    rows = df.select(
        effect_size("change").alias("m"), effect_sentence(F.lit("CO"), F.lit("Respiratory Mortality"), "change").alias("s")
    ).collect()
    assert [r.m for r in rows][:3] == [0.01, 3.12, None]
    assert rows[0].s == "A 10% rise in CO is predicted to cause a 0.00% decrease in Respiratory Mortality."
    assert rows[1].s.endswith("3.12% decrease in Respiratory Mortality.")
    assert rows[2].s is None
    # Half-even rounding: 0.125 reads as 0.12.
    assert "0.12% increase" in rows[3].s
    assert not math.isnan(rows[3].m)
