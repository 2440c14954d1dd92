"""The highest inner products of whole-number vectors, exactly, from sorted lists.

Every component of the vectors is a list sorted by value.  A query reads all
lists step by step from its better end.  What was read gives each vector a
lower and an upper bound of its score, as an unread component is worth at most
what was read last and at least the list's other end.  Reading stops as soon as
no vector outside the best ``k`` can still reach them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import written
from panelcast.sources.package import ship_package

#: Rows that a task holds at a time: of the vectors searched, and of the queries.
BLOCK, QUERY_BLOCK = 16_384, 4_096
#: Queries that read the lists together.
TOGETHER = 64
#: Reading stops when no more than this many vectors can be among the best; their scores are then worked out in full.
RESOLVED = 64
#: Depths at which bounds are compared, as shares of the lists.
DEPTHS = (0.25, 0.5, 0.625, 0.75, 0.8125, 0.875, 0.9375)


class SortedLists:
    """The vectors of one block with the place of each component in its sorted list."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.numbers = ids, vectors, vectors.astype(float)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.numbers, order, axis=0)
        self.place = np.empty(order.shape, np.int32)
        np.put_along_axis(self.place, order, np.arange(len(ids), dtype=np.int32)[:, None], axis=0)

    def candidates(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the rows that may be among its ``k`` best, after reading the lists as far as needed.

        Positive weights read a list from its top, negative ones from its
        bottom, so each list is read from both ends at once.
        """
        n = len(self.ids)
        weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).T.astype(float)
        possible = [np.flatnonzero(self.ids != o) for o in own]
        if n <= RESOLVED + 1:
            return possible
        # Room for rounding in the bounds, which are kept as floating-point numbers.
        slack = 1e-12 * (np.abs(weights).T @ np.tile(np.abs(self.numbers).max(axis=0), 2))
        worst = np.concatenate([self.values[0], self.values[-1]])[:, None] * weights
        known, read, going = np.zeros((n, len(queries))), 0, np.arange(len(queries))
        for depth in (int(n * share) for share in DEPTHS):
            top, bottom = self.place >= n - depth, self.place < depth
            fresh = np.concatenate([top & (self.place < n - read), bottom & (self.place >= read)], axis=1)
            known += (fresh * np.tile(self.numbers, 2)) @ weights[:, going]
            last = np.concatenate([self.values[n - depth], self.values[depth - 1]])[:, None] * weights[:, going]
            unread = 1.0 - np.concatenate([top, bottom], axis=1)
            lower, upper, read = known + unread @ worst[:, going], known + unread @ last, depth
            lower[self.ids[:, None] == own[going]] = -np.inf
            bar = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(going), -np.inf)
            # An equal score may still win by its id, so only what stays below the bar is out.
            reach = (upper >= bar - slack[going]) & (self.ids[:, None] != own[going])
            few = reach.sum(axis=0) <= RESOLVED
            for i in np.flatnonzero(few):
                possible[going[i]] = np.flatnonzero(reach[:, i])
            known, going = known[:, ~few], going[~few]
            if not len(going):
                break
        return possible

    def best(self, queries: np.ndarray, own: np.ndarray, k: int):
        """``query, ids, scores`` of the ``k`` best rows for each query, ties to the smaller id."""
        for start in range(0, len(queries), TOGETHER):
            part = slice(start, start + TOGETHER)
            for query_id, query, rows in zip(own[part], queries[part], self.candidates(queries[part], own[part], k)):
                scores = self.vectors[rows] @ query
                first = np.lexsort((self.ids[rows], -scores))[:k]
                yield query_id, self.ids[rows][first], scores[first]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows of ``vectors`` with the highest inner product.

    Both tables have ``vec_id`` and ``embedding``, an array of whole numbers.
    Ties go to the smaller id and a query's own id is no candidate for it.
    Shorter vectors count as if they ended in zeros, and of rows that repeat an
    id the one with the least vector is used.  Rows without an id or vector, or
    with a null in it, take no part.  Scores must fit into 64 bits.

    Queries and vectors meet in blocks of bounded size, spread by a hash of
    their ids; each pair of blocks gives at most ``k`` rows for a query.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df):
        numbers = F.col("embedding").cast("array<bigint>")
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"))
        rows = rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull()))
        return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    base, asked = written(usable(vectors), "lists"), written(usable(queries), "asked")
    count = lambda df: df.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    (n, width), (n_asked, width_asked) = count(base), count(asked)
    width = max(width, width_asked)
    blocks, query_blocks = max(1, -(-n // BLOCK)), max(1, -(-n_asked // QUERY_BLOCK))
    whole = F.concat("embedding", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))).alias("embedding")
    own = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
    each = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    left = asked.select("vec_id", whole, own(query_blocks).alias("q"), each(blocks).alias("b"))
    right = base.select("vec_id", whole, own(blocks).alias("b"), each(query_blocks).alias("q"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and there.num_rows:
            matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            lists = SortedLists(there["vec_id"].to_numpy(), matrix(there))
            for query_id, ids, scores in lists.best(matrix(asked), asked["vec_id"].to_numpy(), k):
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
