"""Where jobs keep the tables they write, and how they write them.

Every table a job writes lives under one shared root: the Spark setting
``spark.panelcast.storage`` when given, else ``<spark.checkpoint.dir>/panelcast``.
The checkpoint folder is the one the cluster names as shared storage, so a
table written there survives the loss of any executor.  Library code never
invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    root = spark.conf.get("spark.panelcast.storage", None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not base:
            base = spark.sparkContext.getCheckpointDir()
        if not base:
            raise RuntimeError(
                "No shared storage: set spark.checkpoint.dir or spark.panelcast.storage"
            )
        root = base.rstrip("/") + "/panelcast"
    return root.rstrip("/")


def input_tag(base_dir: str) -> str:
    """Short stable tag naming the outputs built from one input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of a named output table built from ``base_dir``."""
    return f"{storage_root(spark)}/tables/{input_tag(base_dir)}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (checkpoints, model files)."""
    return f"{storage_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and return it read back.

    Every build goes to a folder of its own under ``path``; once it is
    complete, the small file ``_current`` names it.  Frames that read an
    earlier build stay valid, and a build that fails leaves the old table in
    force.  Reading back cuts the lineage: later actions start from the
    written files instead of recomputing the plan.
    """
    spark = df.sparkSession
    build = f"build-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{build}")
    write_text(spark, f"{path}/_current", build)
    return spark.read.parquet(f"{path}/{build}")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table last completed by ``write_parquet``."""
    build = read_text(spark, f"{path}/_current")
    if build is None:
        raise FileNotFoundError(f"No stored table at {path}")
    return spark.read.parquet(f"{path}/{build}")


def file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of each file at ``path``; none when it is missing."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    if fs.exists(jpath):
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            found[st.getPath().toString()] = f"{st.getLen()}:{st.getModificationTime()}"
    return found


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of the input files, hashed."""
    parts = []
    for p in paths:
        parts += [f"{name}:{version}" for name, version in file_versions(spark, p).items()] or [f"{p}:missing"]
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str | None:
    """First line of a small text file on the shared storage, or None when it is missing."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hconf)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file on the shared storage."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hconf)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _code_hash() -> str:
    """Hash of this library's sources, so a code change invalidates every stored table."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for dirpath, dirs, files in sorted(os.walk(root)):
        dirs.sort()
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode() + b"\0" + fh.read())
    return h.hexdigest()[:16]


CODE_HASH = _code_hash()


def input_stamp(spark: SparkSession, inputs: list[str], version: str) -> str:
    """Stamp of a derived table: its inputs' file sizes and times, the build version and the code."""
    return json.dumps({"inputs": fingerprint(spark, inputs), "version": version, "code": CODE_HASH})


def is_fresh(spark: SparkSession, path: str, stamp: str) -> bool:
    """Whether the table at ``path`` was built under ``stamp``."""
    return read_text(spark, path.rstrip("/") + ".stamp") == stamp


def mark_fresh(spark: SparkSession, path: str, stamp: str) -> None:
    write_text(spark, path.rstrip("/") + ".stamp", stamp)


def materialized(
    spark: SparkSession,
    path: str,
    inputs: list[str],
    build,
    version: str,
    refresh: bool = False,
) -> DataFrame:
    """Read the table at ``path`` if it was built from the same inputs, else build it.

    ``inputs`` are the source paths whose file sizes and modification times
    decide freshness; ``version`` names the build logic.  A stale or missing
    table is rebuilt by ``build()`` and overwritten.  Downstream jobs use this
    to share one written panel instead of each recomputing it.
    """
    stamp = input_stamp(spark, inputs, version)
    if not refresh and is_fresh(spark, path, stamp):
        return read_stored(spark, path)
    df = write_parquet(build(), path)
    mark_fresh(spark, path, stamp)
    return df


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Overwrite one small file on the shared storage (model state, checkpoints)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hconf)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hconf)
    if not fs.exists(jpath):
        return None
    size = fs.getFileStatus(jpath).getLen()
    stream = fs.open(jpath)
    try:
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 1 << 16, False)
        data = bytes(buf.toByteArray())
    finally:
        stream.close()
    assert len(data) == size
    return data


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(hconf).exists(jpath))
