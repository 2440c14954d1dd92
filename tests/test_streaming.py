"""Streams end equal to the batch jobs, across a stop and restart, without double counting."""

import json

from pyspark.sql import functions as F

from helpers import assert_same, to_pandas
from panelcast.functions.text import iso_date
from panelcast.plans.readings import pollution_state_year, reading_name_codes
from panelcast.sources.store import read_text, table_path
from panelcast.sources.tables import read_table
from panelcast.streaming.readings import stream_pollution_state_year_job, stream_quarantine, stream_regional_means


def test_regional_stream_resumes_and_matches_batch(spark, odd_dir, scratch_dir):
    readings = read_table(spark, odd_dir, "pollution_readings")
    lookup = reading_name_codes(
        read_table(spark, odd_dir, "region_codes"), read_table(spark, odd_dir, "aqi_county_year"), read_table(spark, odd_dir, "aqi_files")
    )
    # Parts cut by a hash of the row, so every part holds early and late dates alike.
    part = F.pmod(F.xxhash64("row_index", "reading_date"), F.lit(3))
    parts = [readings.filter(part == p) for p in range(3)]
    flat = f"{scratch_dir}/flat"
    for p in range(2):
        parts[p].coalesce(1).write.mode("append").parquet(flat)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = stream_regional_means(spark, flat, readings.schema, lookup, out, ckpt, max_files_per_trigger=1, compact_every=2)
    assert first.count() > 0
    parts[2].coalesce(1).write.mode("append").parquet(flat)
    # Restart on the same checkpoint: only the new file is read.
    final = stream_regional_means(spark, flat, readings.schema, lookup, out, ckpt, max_files_per_trigger=1, compact_every=2)
    expected = pollution_state_year(
        readings, read_table(spark, odd_dir, "region_codes"), read_table(spark, odd_dir, "aqi_county_year"), read_table(spark, odd_dir, "aqi_files")
    )
    assert_same(final, to_pandas(expected))


def test_a_later_call_reads_only_new_files(spark, odd_dir, scratch_dir):
    tables = {t: read_table(spark, odd_dir, t) for t in ("pollution_readings", "region_codes", "aqi_county_year", "aqi_files")}
    readings = tables.pop("pollution_readings").withColumn("part", F.pmod(F.xxhash64("row_index"), F.lit(3)))
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    arrive = lambda parts: readings.where(F.col("part").isin(parts)).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/pollution_readings.parquet")
    expected = lambda: to_pandas(pollution_state_year(read_table(spark, scratch_dir, "pollution_readings"), tables["region_codes"], tables["aqi_county_year"], tables["aqi_files"]))
    arrive([0, 1])
    assert_same(stream_pollution_state_year_job(spark, scratch_dir), expected())
    arrive([2])
    assert_same(stream_pollution_state_year_job(spark, scratch_dir), expected())
    assert_same(stream_pollution_state_year_job(spark, scratch_dir), expected())
    folder = json.loads(read_text(spark, table_path(spark, scratch_dir, "streams/pollution-state-year/_state")))["folder"]
    taken = spark.read.parquet(f"{folder}/out/partials").groupBy("batch").agg(F.sum("unnamed_0__n").alias("n"))
    dated = readings.where(iso_date("reading_date").isNotNull() & F.col("state").isNotNull())
    assert {r.batch: r.n for r in taken.collect()} == {0: dated.where("part < 2").count(), 1: dated.where("part = 2").count()}
    # A file that was read is replaced: everything is read again.
    readings.where("part = 1").drop("part").coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/pollution_readings.parquet")
    assert_same(stream_pollution_state_year_job(spark, scratch_dir), expected())


def test_quarantine_stream_keeps_repeats(spark, odd_dir, scratch_dir):
    readings = read_table(spark, odd_dir, "pollution_readings")
    lookup = reading_name_codes(
        read_table(spark, odd_dir, "region_codes"), read_table(spark, odd_dir, "aqi_county_year"), read_table(spark, odd_dir, "aqi_files")
    )
    flat = f"{scratch_dir}/flat"
    readings.repartition(2).write.parquet(flat)
    got = stream_quarantine(spark, flat, readings.schema, lookup, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    known = {r.name for r in lookup.collect()}
    from panelcast.functions.text import iso_date

    rows = readings.select("row_index", "site_id", "reading_date", "state", iso_date("reading_date").alias("d")).collect()
    expected = []
    for r in rows:
        bad_date = r.d is None
        bad_region = r.state is None or r.state.lower() not in known
        if bad_date or bad_region:
            reason = "both" if bad_date and bad_region else ("date" if bad_date else "region")
            expected.append((r.row_index, r.site_id, r.reading_date, r.state, reason))
    got_rows = sorted(tuple(x) for x in got.collect())
    assert got_rows == sorted(expected, key=lambda t: tuple(t))
