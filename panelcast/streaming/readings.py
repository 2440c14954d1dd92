"""Structured Streaming versions of the reading aggregates.

The reading stream is a file stream over Parquet exports; the region lookup
tables are static.  Late readings -- dated before readings already seen --
must still update their period, so no watermark may drop them, and a state
store holding every period forever would grow without bound.  The
aggregating streams therefore keep no streaming state at all:

* each micro-batch is reduced to partial sums and counts per fine key and
  written with ``foreachBatch`` into its own ``batch=<id>`` folder, with
  overwrite, so a batch replayed after a failure replaces its own output and
  nothing is counted twice;
* the stream's checkpoint records which files were consumed, so a restarted
  query resumes after the last committed batch;
* every few batches the partials are compacted into one summed table, so
  the result -- the final aggregate over compaction plus newer partials,
  rewritten after every batch for the regional means and at the end for the
  larger per-site daily means -- reads a bounded amount of data.

The quarantine stream is stateless and uses the exactly-once file sink.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.config import READING_MEASURES, ROW_INDEX_FEATURE
from panelcast.functions.text import iso_date
from panelcast.operators.aggregate import finish_means, partial_means
from panelcast.plans.readings import MEAN_COLUMNS, reading_name_codes
from panelcast.sources.store import file_versions, fingerprint, path_exists, read_stored, read_text, table_path, write_parquet, write_text
from panelcast.sources.tables import read_table, table_file, table_files

DAILY_MEASURES = ["o3_mean", "co_mean", "so2_mean", "no2_mean"]


def reading_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet readings; ``source`` is a folder or one file inside one."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if source.endswith(".parquet") and not source.endswith("/"):
        folder, name = os.path.split(source.rstrip("/"))
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(source)
        if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


def _partials_path(out: str) -> str:
    return f"{out}/partials"


class PartialStore:
    """Per-batch partial sums of a stream, with periodic compaction.

    Batch ``b`` writes ``partials/batch=b`` (overwritten if the batch is
    replayed).  Every ``compact_every`` batches the latest compacted totals
    and the newer partials are summed into ``compacted/upto=b`` and a marker
    records ``b``; totals are read from that compaction plus the partials of
    later batches only, so reads stay bounded however long the stream runs.
    A replayed batch at or below the marker is already in the compaction and
    is ignored.  Nothing is deleted.
    """

    def __init__(self, out: str, keys: list[str], sums: list[str], compact_every: int = 16):
        self.out, self.keys, self.sums, self.compact_every = out, keys, sums, compact_every

    def _marker(self) -> str:
        return f"{self.out}/compacted/LATEST"

    def _latest(self, spark: SparkSession) -> int | None:
        text = read_text(spark, self._marker())
        return int(text) if text else None

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])

    def _collect(self, spark: SparkSession, upto: int | None) -> DataFrame | None:
        latest = self._latest(spark)
        parts = None
        if path_exists(spark, _partials_path(self.out)):
            parts = spark.read.parquet(_partials_path(self.out))
            if latest is not None:
                parts = parts.filter(F.col("batch") > latest)
            if upto is not None:
                parts = parts.filter(F.col("batch") <= upto)
            parts = parts.select(*self.keys, *self.sums)
        if latest is not None:
            base = spark.read.parquet(f"{self.out}/compacted/upto={latest}").select(*self.keys, *self.sums)
            parts = base if parts is None else base.unionByName(parts)
        return parts

    def add(self, part: DataFrame, batch_id: int) -> None:
        spark = part.sparkSession
        part.select(*self.keys, *self.sums).write.mode("overwrite").parquet(f"{_partials_path(self.out)}/batch={batch_id}")
        latest = self._latest(spark)
        if (batch_id + 1) % self.compact_every == 0 and (latest is None or batch_id > latest):
            rows = self._collect(spark, batch_id)
            self._summed(rows).write.mode("overwrite").parquet(f"{self.out}/compacted/upto={batch_id}")
            write_text(spark, self._marker(), str(batch_id))

    def totals(self, spark: SparkSession) -> DataFrame | None:
        rows = self._collect(spark, None)
        return None if rows is None else self._summed(rows)


def _regional_store(out: str, compact_every: int = 16) -> PartialStore:
    sums = [c + suffix for c in MEAN_COLUMNS for suffix in ("__s", "__n")]
    return PartialStore(out, ["name", "year"], sums, compact_every)


def regional_means_from_partials(spark: SparkSession, out: str, lookup: DataFrame, compact_every: int = 16) -> DataFrame:
    """Final regional yearly means from the stream's partial sums."""
    coded = _regional_store(out, compact_every).totals(spark).join(lookup, "name", "inner")
    return coded.groupBy("state_fips", "year").agg(*finish_means(MEAN_COLUMNS)).select("state_fips", "year", *MEAN_COLUMNS)


def stream_regional_means(
    spark: SparkSession,
    source: str,
    schema: StructType,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Run the regional yearly means stream until the source is drained; returns the result table."""
    lookup = lookup.cache()
    stream = reading_stream(spark, source, schema, max_files_per_trigger)
    dated = (
        stream.select(
            F.lower("state").alias("name"),
            iso_date("reading_date").alias("date"),
            F.col("row_index").cast("double").alias(ROW_INDEX_FEATURE),
            *READING_MEASURES,
        )
        .filter(F.col("date").isNotNull() & F.col("name").isNotNull())
        .withColumn("year", F.year("date"))
    )

    store = _regional_store(out, compact_every)

    def batch(df: DataFrame, batch_id: int) -> None:
        part = df.groupBy("name", "year").agg(*partial_means({c: F.col(c) for c in MEAN_COLUMNS}))
        store.add(part, batch_id)
        write_parquet(regional_means_from_partials(df.sparkSession, out, lookup, compact_every), f"{out}/result")

    _run(dated.writeStream.foreachBatch(batch), checkpoint)
    if not path_exists(spark, f"{out}/result"):
        return spark.createDataFrame([], "state_fips string, year int, " + ", ".join(f"{c} double" for c in MEAN_COLUMNS))
    return read_stored(spark, f"{out}/result")


def _daily_store(out: str, compact_every: int = 16) -> PartialStore:
    sums = ["n_readings"] + [c + suffix for c in DAILY_MEASURES for suffix in ("__s", "__n")]
    return PartialStore(out, ["site_id", "day"], sums, compact_every)


def site_daily_from_partials(spark: SparkSession, out: str, compact_every: int = 16) -> DataFrame:
    totals = _daily_store(out, compact_every).totals(spark)
    return totals.groupBy("site_id", "day").agg(
        F.sum("n_readings").alias("n_readings"), *finish_means(DAILY_MEASURES)
    ).select("site_id", "day", "n_readings", *DAILY_MEASURES)


def stream_site_daily_means(
    spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Run the per-site daily means stream until drained, then rewrite and return the result table."""
    stream = reading_stream(spark, source, schema, max_files_per_trigger)
    dated = stream.select("site_id", iso_date("reading_date").alias("day"), *DAILY_MEASURES).filter(F.col("day").isNotNull())

    store = _daily_store(out, compact_every)

    def batch(df: DataFrame, batch_id: int) -> None:
        part = df.groupBy("site_id", "day").agg(
            F.count(F.lit(1)).alias("n_readings"), *partial_means({c: F.col(c) for c in DAILY_MEASURES})
        )
        store.add(part, batch_id)

    _run(dated.writeStream.foreachBatch(batch), checkpoint)
    if not path_exists(spark, _partials_path(out)):
        return spark.createDataFrame([], "site_id bigint, day date, n_readings bigint, " + ", ".join(f"{c} double" for c in DAILY_MEASURES))
    return write_parquet(site_daily_from_partials(spark, out, compact_every), f"{out}/result")


def stream_quarantine(
    spark: SparkSession,
    source: str,
    schema: StructType,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Divert readings whose date or region can never reach a regional mean; returns the quarantine table."""
    names = lookup.select(F.col("name").alias("__known")).distinct()
    stream = reading_stream(spark, source, schema, max_files_per_trigger)
    joined = stream.join(names, F.lower(stream["state"]) == names["__known"], "left")
    bad_date = iso_date("reading_date").isNull()
    bad_region = F.col("__known").isNull()
    reason = F.when(bad_date & bad_region, "both").when(bad_date, "date").when(bad_region, "region")
    quarantined = joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "row_index", "site_id", "reading_date", "state", "reason"
    )
    _run(quarantined.writeStream.format("parquet").option("path", f"{out}/quarantine"), checkpoint)
    if not path_exists(spark, f"{out}/quarantine/_spark_metadata"):
        return spark.createDataFrame([], "row_index bigint, site_id bigint, reading_date string, state string, reason string")
    return spark.read.parquet(f"{out}/quarantine")


# Jobs -------------------------------------------------------------------


def _stream_inputs(spark: SparkSession, base_dir: str):
    source = table_file(base_dir, "pollution_readings")
    schema = spark.read.parquet(source).schema
    lookup = reading_name_codes(
        read_table(spark, base_dir, "region_codes"),
        read_table(spark, base_dir, "aqi_county_year"),
        read_table(spark, base_dir, "aqi_files"),
    )
    return source, schema, lookup


#: Raised when a stream's stored progress no longer fits its code.
STREAM_VERSION = 1


def _stream_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where a stream keeps its output and progress.

    Calls share one folder as long as files are only added to the readings, so
    each call reads the new ones alone.  When a file that was read has changed or
    gone, or the region lookup has changed, earlier results no longer hold and the
    stream begins anew in another folder.
    """
    root = table_path(spark, base_dir, f"streams/{name}")
    files = file_versions(spark, table_file(base_dir, "pollution_readings"))
    files = {f: version for f, version in files.items() if f.rsplit("/", 1)[1][0] not in "_."}  # readers skip such files too
    static = f"{STREAM_VERSION}:{fingerprint(spark, table_files(base_dir, ['region_codes', 'aqi_county_year', 'aqi_files']))}"
    state = json.loads(read_text(spark, f"{root}/_state") or "{}")
    if state.get("static") != static or any(files.get(f) != version for f, version in state["files"].items()):
        state = {"static": static, "folder": f"{root}/{uuid.uuid4().hex[:12]}"}
    write_text(spark, f"{root}/_state", json.dumps(state | {"files": files}))
    return state["folder"]


def stream_pollution_state_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the readings of ``base_dir`` through the regional means, going on where an earlier call stopped."""
    source, schema, lookup = _stream_inputs(spark, base_dir)
    run = _stream_folder(spark, base_dir, "pollution-state-year")
    return stream_regional_means(spark, source, schema, lookup, f"{run}/out", f"{run}/checkpoint")


def stream_site_daily_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    source, schema, _lookup = _stream_inputs(spark, base_dir)
    run = _stream_folder(spark, base_dir, "site-daily")
    return stream_site_daily_means(spark, source, schema, f"{run}/out", f"{run}/checkpoint")


def stream_reading_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    source, schema, lookup = _stream_inputs(spark, base_dir)
    run = _stream_folder(spark, base_dir, "quarantine")
    return stream_quarantine(spark, source, schema, lookup, f"{run}/out", f"{run}/checkpoint")
