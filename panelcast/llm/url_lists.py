"""Pages judged by the URL lists that were in force when they were fetched.

A list changes over time: each dated entry puts a host, with everything below
it, on a list or takes it off again.  The entries of a host become intervals of
validity, and each fetch is joined to the interval that holds its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-cased host of a URL without user, port and final dots; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[0-9a-f:.]+\]|[^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, host, since, until`` during which a host is on a list; ``until`` is exclusive, null if open.

    ``entries`` has ``list, host, listed, at``: from time ``at`` on the host is
    listed or not.  Entries that repeat the state before them change nothing;
    of entries at the same time listing wins.  Rows with a null are ignored.
    """
    entries = entries.dropna(subset=["list", "host", "listed", "at"]).withColumn("host", F.lower("host"))
    entries = entries.groupBy("list", "host", "at").agg(F.max("listed").alias("listed"))
    order = W.partitionBy("list", "host").orderBy("at")
    changes = entries.withColumn("was", F.lag("listed", 1, False).over(order)).where("listed <> was")
    return changes.withColumn("until", F.lead("at").over(order)).where("listed").select("list", "host", F.col("at").alias("since"), "until")


def listed_fetches(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, host, lists, blocked_by`` of every row of ``fetches(page_id, url, fetched_at)``.

    ``lists`` names the lists that held the page's host or a domain above it
    when it was fetched, sorted; ``blocked_by`` is the most specific such host.
    Both are empty or null for pages on no list, without a host or without a
    time.  Repeated rows give repeated results.

    Only distinct hosts and times are joined, so a busy host costs the join no
    more than its times; the pages then look up the answer for theirs.
    """
    pages = fetches.select("page_id", url_host(F.col("url")).alias("host"), "fetched_at")
    asked = pages.dropna(subset=["host", "fetched_at"]).select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = asked.select("host", "fetched_at", F.explode(above).alias("domain"))
    valid = validity_intervals(entries).withColumnRenamed("host", "domain")
    inside = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    answers = asked.join(valid, "domain").where(inside).groupBy("host", "fetched_at").agg(
        F.sort_array(F.collect_set("list")).alias("lists"), F.max_by("domain", F.length("domain")).alias("blocked_by")
    )
    none = F.array().cast("array<string>")
    return pages.join(answers, ["host", "fetched_at"], "left").select("page_id", "host", F.coalesce("lists", none).alias("lists"), "blocked_by")
