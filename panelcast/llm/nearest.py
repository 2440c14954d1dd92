"""Nearest neighbours by inner product through multi-index hashing.

Vectors become binary codes by a rotation learned so that little is lost by
keeping signs only.  A code is cut into substrings, and each substring is an
index of its own: a code within ``r`` bits of a query's is within ``r / m`` bits
of it in one of the ``m`` substrings, so looking up the few values near the
query's substrings retrieves every such code.  Their vectors are then compared
as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import ship_package, written

#: Vectors to learn the codes from, taken in the order of a hash of their id.
MAX_SAMPLE = 10_000
#: Rows that a task holds at a time: of the vectors searched, and of the queries.
BLOCK, QUERY_BLOCK = 16_384, 4_096
#: Share of the sample's true neighbours that the radius must cover.
COVER = 0.98
_ONES = np.array([v.bit_count() for v in range(256)], np.uint8)


@dataclass
class Codes:
    """A learned binary code: bits are the signs of ``(vector - centre) @ rotation``."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of substrings, a byte each, for every vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Rotate the centred sample until its signs change it least, then set the radius by its true neighbours."""
    centre = sample.mean(axis=0)
    x = sample - centre
    _, axes = np.linalg.eigh(x.T @ x)
    rotation = axes @ np.linalg.qr(np.random.default_rng(7).normal(size=axes.shape))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(x.T @ np.sign(x @ rotation), full_matrices=False)
        rotation = u @ v
    codes = Codes(centre, rotation, 0)
    bits = codes.encode(sample)
    queries = np.arange(0, len(sample), max(1, len(sample) // 500))
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    apart = _ONES[bits[queries][:, None, :] ^ bits[near]].sum(axis=2)
    codes.radius = int(np.quantile(apart, COVER)) if apart.size else 0
    return codes


class SubstringIndex:
    """For each byte of the codes, the rows ordered by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.first = np.array([np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order.T)])

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``query`` in at most ``radius`` bits."""
        n, parts = self.codes.shape
        hit = np.zeros(n, bool)
        for part in range(parts):
            for value in np.flatnonzero(_ONES[np.arange(256) ^ query[part]] <= radius // parts):
                hit[self.order[self.first[part, value] : self.first[part, value + 1], part]] = True
        rows = np.flatnonzero(hit)
        return rows[_ONES[self.codes[rows] ^ query].sum(axis=1, dtype=np.int64) <= radius]


def search_block(codes: Codes, query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` best found rows of a block for every query; the radius grows until enough are within it."""
    index, out = SubstringIndex(codes.encode(vectors)), []
    for query_id, query, code in zip(query_ids, queries, codes.encode(queries)):
        radius = codes.radius
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= k or radius >= 8 * len(code):
                break
            radius += max(1, len(code))
        scores = vectors[rows] @ query
        for r in np.lexsort((ids[rows], -scores))[:k]:
            out.append((int(query_id), int(ids[rows[r]]), float(scores[r])))
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows of ``vectors`` with the largest inner product.

    Both tables have ``vec_id, embedding``.  Rows without an id, and vectors
    that are null, zero, of another length than most or hold a null or a
    non-finite number, take no part.  A query's own id is no candidate for it,
    ties go to the smaller id, and of rows that repeat an id one is used.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df):
        x = F.col("embedding")
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & good).dropDuplicates(["vec_id"])

    base = usable(vectors)
    lengths = base.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base = written(base.where(F.size("embedding") == lengths["size"]), "vectors")
    queries = usable(queries).where(F.size("embedding") == lengths["size"])
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("embedding").toArrow()
    codes = spark.sparkContext.broadcast(learn_codes(np.array(sample["embedding"].to_pylist()), k))
    # Every block of queries meets every block of vectors; hashing the ids keeps the blocks about equal.
    blocks = max(1, -(-base.count() // BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")).withColumn("b", each(blocks))
    right = base.withColumn("b", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("q", each(query_blocks))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and there.num_rows:
            matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            rows = search_block(codes.value, asked["vec_id"].to_numpy(), matrix(asked), there["vec_id"].to_numpy(), matrix(there), k)
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(search, schema)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
