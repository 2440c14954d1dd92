"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import written


def _towards_least(links: DataFrame, above_only: bool) -> DataFrame:
    """One step: connect the neighbours of each node to the least node among them.

    With ``above_only`` every node passes on its larger neighbours, otherwise
    itself and its smaller ones.  Taking minima by an aggregate and joining
    them back keeps the neighbours of a busy node spread over many tasks.
    """
    pairs = links.select("a", "b")
    if above_only:
        pairs = pairs.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    if above_only:
        least = least.withColumn("least", F.least("a", "least"))
        out = pairs.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` but the least of each component.

    The two alternating steps need a number of rounds logarithmic in the
    number of nodes.  Each round is written, so lineage stays short.  Links
    with a null end and links of a node to itself say nothing and are ignored.
    """
    state = None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = written(_towards_least(_towards_least(links, True), False), "components")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
