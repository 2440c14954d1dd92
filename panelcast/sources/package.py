"""Sending this library to the executors."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

from panelcast.sources.store import path_exists, storage_root, write_bytes


def ship_package(spark: SparkSession) -> None:
    """Make ``panelcast`` importable on the executors (once per Spark context).

    The package's sources are zipped in memory, written to the shared
    storage under a name derived from their content, and added with
    ``addPyFile``, which distributes the file to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_panelcast_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for dirpath, dirs, files in sorted(os.walk(root)):
            dirs.sort()
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, os.path.dirname(root)), date_time=(1980, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        z.writestr(info, fh.read())
    data = buf.getvalue()
    target = f"{storage_root(spark)}/lib/panelcast-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    if not path_exists(spark, target):
        write_bytes(spark, target, data)
    sc.addPyFile(target)
    sc._panelcast_shipped = True
