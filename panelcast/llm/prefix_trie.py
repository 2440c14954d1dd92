"""The tree of shared conversation openings, with totals for every node.

Conversations are sorted by their turns, so those that share an opening stand
together and one pass with a stack finishes every node.  The sorted order is
cut into shards at sampled splitters.  An opening can lie in two shards only if
the splitter between them begins with it.  The tree of the splitters, the
skeleton, is therefore sent to every task: shards finish all other nodes by
themselves and report their part of the skeleton's nodes, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, ordered_digests, written

#: Turns of one shard, on average.
SHARD_TURNS = 500_000
#: Conversations looked at for each splitter.
SAMPLE = 64
#: Bytes that stand for a turn in a path: a digest of role and text, then the text's length.
DIGEST, TURN = 16, 24
#: Conversation ids that are written into a list or its digest at a time.
PIECE = 4_096

TRIE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What a shard returns: finished nodes, with the skeleton node above them if there is one;
#: its part of each skeleton node; and pieces of the lists of conversations that end there.
SHARD_ROWS = TRIE + ", node int, above int, shard int, piece int, ends string"
_NAMES = [column.split()[0] for column in SHARD_ROWS.split(", ")]
_TYPES = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[column.split()[1]] for column in SHARD_ROWS.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: one binary value for each conversation, which sorts and compares like its turns."""
    said, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, said).cast("binary"))
    key = F.concat(digest, F.lpad(F.hex(F.octet_length(said).cast("long")), 2 * (TURN - DIGEST), "0"))
    in_order = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), key.alias("key"))))
    ids = lambda df: df.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    paths = ids(turns).groupBy("conv_id").agg(F.unhex(F.array_join(in_order.key, "")).alias("path"))
    if conversations is not None:
        paths = ids(conversations).select("conv_id").distinct().join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    return paths


class Skeleton:
    """The openings of the splitters.  Node 0 is the root, and parents come before their children."""

    def __init__(self, paths: list[bytes]):
        self.children: list[dict[bytes, int]] = [{}]
        self.parent, self.depth, self.size = [-1], [0], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN):
                turn = path[at : at + TURN]
                if turn not in self.children[node]:
                    self.children[node][turn] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.size.append(int.from_bytes(turn[DIGEST:], "big"))
                    self.children.append({})
                node = self.children[node][turn]

    def totals(self, parts: dict[int, dict]) -> list[tuple]:
        """``node`` and the columns of the tree from the summed parts of all shards, children before parents."""
        leaves, once, rows = [0] * len(self.parent), list(self.size), []
        for node in range(len(self.parent) - 1, -1, -1):
            part, up = parts[node], self.parent[node]
            children = part["n_children"] + len(self.children[node])
            leaves[node] += not children
            above = parts[up]["conv_id"] if node else None
            rows.append((node, part["conv_id"], self.depth[node], above, part["n_convs"], children, part["n_leaves"] + leaves[node], part["saved_tokens"] - once[node]))
            if node:
                leaves[up] += leaves[node]
                once[up] += once[node]
        return rows


@dataclass(slots=True)
class OpenNode:
    """A node between the root and the current conversation, with what was seen of it so far."""

    skeleton: int | None
    size: int
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list = field(default_factory=list)
    pieces: int = 0
    digest: object = None
    finished: list = field(default_factory=list)


class ShardPass:
    """One pass over sorted conversations; ``out`` collects rows of ``SHARD_ROWS``."""

    def __init__(self, skeleton: Skeleton, number: int):
        self.skeleton, self.number, self.out = skeleton, number, []
        self.path, self.stack = b"", [OpenNode(0, 0)]

    def add(self, path: bytes, conv_id: int) -> None:
        """Close what the conversation does not share with the one before it, and open the rest of its path."""
        shared, end = 0, min(len(path), len(self.path))
        while shared < end and path[shared : shared + TURN] == self.path[shared : shared + TURN]:
            shared += TURN
        self.close(1 + shared // TURN)
        for at in range(shared, len(path), TURN):
            turn, above = path[at : at + TURN], self.stack[-1].skeleton
            known = None if above is None else self.skeleton.children[above].get(turn)
            self.stack.append(OpenNode(known, int.from_bytes(turn[DIGEST:], "big")))
        self.path, node = path, self.stack[-1]
        node.convs += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(conv_id)
        if len(node.ends) == PIECE:
            self._list_ends(node)

    def close(self, left_open: int) -> None:
        """Finish the deepest nodes until ``left_open`` remain, and pass their totals up."""
        while len(self.stack) > left_open:
            node = self.stack.pop()
            above = self.stack[-1] if self.stack else None
            if node.ends:
                self._list_ends(node)
            if node.skeleton is None:
                node.leaves += not node.children
                node.saved += (node.convs - 1) * node.size
                for row in node.finished:
                    self._put(**row, parent_conv_id=node.first)
                row = self._totals(node) | {"ends_sha256": (node.digest or hashlib.sha256()).hexdigest()}
                above.children += 1
                if above.skeleton is None:
                    above.finished.append(row)
                else:
                    self._put(**row, above=above.skeleton)
            else:
                node.saved += node.convs * node.size
                self._put(**self._totals(node), node=node.skeleton)
            if above:
                above.convs += node.convs
                above.first = node.first if above.first is None else min(above.first, node.first)
                above.leaves += node.leaves
                above.saved += node.saved

    def _list_ends(self, node: OpenNode) -> None:
        text = ",".join(map(str, node.ends))
        if node.skeleton is None:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update(("," + text if node.pieces else text).encode())
        else:
            self._put(node=node.skeleton, shard=self.number, piece=node.pieces, ends=text)
        node.pieces, node.ends = node.pieces + 1, []

    def _totals(self, node: OpenNode) -> dict:
        return {"conv_id": node.first, "depth": len(self.stack), "n_convs": node.convs, "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved}

    def _put(self, **row) -> None:
        self.out.append(tuple(map(row.get, _NAMES)))

    def rows(self) -> pa.RecordBatch:
        """The rows collected so far, which are then forgotten."""
        columns, self.out = zip(*self.out), []
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """The first conversation of each shard but the first, by a sample that grows with the number of shards only."""
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLE * shards)
    tiles = sample.withColumn("tile", F.ntile(shards).over(W.orderBy("path", "conv_id"))).where("tile > 1")
    first = tiles.groupBy("tile").agg(F.min(F.struct("path", "conv_id")).alias("at")).select("at.*")
    return sorted((bytes(r.path), r.conv_id) for r in first.collect())


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations ``turns(conv_id, turn, role, text)``.

    A node of depth ``d`` is a sequence of ``d`` turns, equal in role and text,
    with which at least one conversation begins; the root has depth 0.  Columns:
    ``conv_id`` (the smallest of its conversations, which names the node together
    with ``depth``), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children at or below it), ``saved_tokens`` (bytes of text that
    need no second pass when openings are computed once: over the node and all
    below it, the last turn's bytes for every conversation but the first) and
    ``ends_sha256`` (digest of the ids that end at the node, ascending, comma-joined).

    Turns are ordered by ``turn``, nulls first, then role and a digest; repeated
    rows count.  A null role or text is empty, and turns without ``conv_id`` are
    left out.  ``conversations`` may name more ids, which have no turns and end
    at the root.  No conversation gives no rows.  A conversation is one row of 24
    bytes a turn; any number of equal ones is spread over the shards.
    """
    spark = turns.sparkSession
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    n, size = paths.agg(F.count("*"), F.sum(F.length("path").cast("long"))).first()
    if not n:
        return spark.createDataFrame([], TRIE)
    shards = min(n, shards or max(spark.sparkContext.defaultParallelism, -(-size // (TURN * SHARD_TURNS))))
    bounds = _splitters(paths, shards)
    skeleton = Skeleton([path for path, _ in bounds])
    shared = spark.sparkContext.broadcast((bounds, skeleton))

    def place(batches):
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            shard = [bisect_right(shared.value[0], key) for key in keys]
            yield pa.record_batch([batch["conv_id"], batch["path"], pa.array(shard, pa.int32())], names=["conv_id", "path", "shard"])

    def walk(batches):
        shard = None
        for batch in batches:
            if batch.num_rows:
                shard = shard or ShardPass(shared.value[1], batch["shard"][0].as_py())
                for path, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
                    shard.add(path, conv_id)
                if shard.out:
                    yield shard.rows()
        if shard:
            shard.close(0)
            yield shard.rows()

    placed = map_arrow(paths, place, "conv_id long, path binary, shard int")
    in_order = placed.repartitionById(shards, "shard").sortWithinPartitions("path", "conv_id")
    rows = written(map_arrow(in_order, walk, SHARD_ROWS), "conversation-trie")

    sums = [F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]]
    parts = {r.node: r.asDict() for r in rows.where("node is not null and piece is null").groupBy("node").agg(*sums).collect()}
    columns = "node int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    top = spark.createDataFrame(skeleton.totals(parts), columns)
    ends = ordered_digests(rows.where("piece is not null"), "node", ["shard", "piece"], "ends", ",")
    names = [column.split()[0] for column in TRIE.split(", ")]
    finished = rows.where("node is null").join(top.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id")), "above", "left")
    return (
        finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id")).select(*names)
        .unionByName(top.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256))).select(*names))
    )
