"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint of 64 bits sums up the word shingles of a text, and texts whose
fingerprints differ in few bits are linked.  To find the links without
comparing everything, the bits are dealt into parts.  If the thresholds ``t_i``
of the parts satisfy ``sum(t_i + 1) = max_bits + 1``, two linked fingerprints
differ in at most ``t_i`` bits of some part ``i``; a part with ``t_i = -1`` is
not looked at.  Bits that go together share a part, so that the other parts
keep their power to tell texts apart, and a dynamic programme picks the number
of parts and the thresholds for which the fewest candidates are expected.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.common import map_arrow, text_bytes, written
from panelcast.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Fingerprints in one bucket up to which they are compared pair by pair.
PAIRED_BUCKET = 5_000
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased word shingles of ``text``; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    # Bit k of each byte is counted in byte-wide lanes, 255 hashes at a time so that no lane overflows.
    out = 0
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, np.arange(0, n, 255))
        ones = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        out |= sum(1 << (8 * int(byte) + k) for byte in np.flatnonzero(2 * ones > n))
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` of every row of ``docs``; ``fp`` holds the 64 bits as a signed long."""

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, fp long")


def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together."""

    def run(batches):
        both, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            n += len(fp)
        i, j = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(i.ravel(), -1)), pa.array(np.append(j.ravel(), -1)), pa.array(np.append(both.ravel(), n))],
            names=["i", "j", "n"],
        )

    rows = map_arrow(codes.select("fp"), run, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    total = 0
    for i, j, n in rows:
        if i < 0:
            total = n
        else:
            both[i, j] = n
    return total, both


def _group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each filled with the bits most correlated with those it has."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (correlation[b, sorted(left - {b})].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            nxt = max(left, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(nxt)
            left.remove(nxt)
        groups.append(sorted(group))
    return groups


def plan_parts(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, for the least expected work.

    The work of a part with threshold ``t`` is its ``n`` times (number of
    values within ``t`` bits) probes plus the pairs expected within ``t`` bits.
    """
    n = max(n, 1)
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    best = None
    for parts in range(1, max_bits + 3):
        groups = _group_bits(correlation, parts)
        chosen: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # sum of (threshold + 1) so far: cost, thresholds
        for group in groups:
            within = np.zeros(max_bits + 2)  # chance that two texts differ in exactly k bits of the group
            within[0] = 1
            for b in group:
                within[1:] = within[1:] * (1 - differ[b]) + within[:-1] * differ[b]
                within[0] *= 1 - differ[b]
            cost, balls = {-1: 0.0}, 0
            for t in range(max_bits + 1):
                balls += len(list(combinations(range(len(group)), t)))
                cost[t] = n * balls + n * n / 2 * within[: t + 1].sum()
            chosen = {
                total: min(
                    (spent + cost[total - used - 1], thresholds + [total - used - 1])
                    for used, (spent, thresholds) in chosen.items()
                    if total - used - 1 in cost
                )
                for total in range(max_bits + 2)
                if any(total - used - 1 in cost for used in chosen)
            }
        spent, thresholds = chosen[max_bits + 1]
        if best is None or spent < best[0]:
            best = spent, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join distinct fingerprints ``codes(fp)`` just as all pairs within ``max_bits`` would.

    Pairs that meet in an ordinary bucket are compared bit by bit.  In a
    crowded bucket that would be quadratic, so its members are linked to every
    value within half the distance instead: two fingerprints within
    ``max_bits`` share such a value, and two that share one are within
    ``max_bits`` (for an odd limit, compared pairs cannot be avoided).
    """
    parts = plan_parts(*bit_statistics(codes), max_bits)
    seats = []
    for p, (group, threshold) in enumerate(parts):
        mask = F.lit(_signed(group))
        for t in range(threshold + 1):
            for flip in combinations(group, t):
                value = F.col("fp").bitwiseAND(mask).bitwiseXOR(F.lit(_signed(flip)))
                seats.append(F.struct(F.lit(p).alias("part"), value.alias("value"), F.lit(t == 0).alias("own")))
    seated = codes.select("fp", F.explode(F.array(*seats)).alias("s")).select("fp", "s.*")
    crowds = seated.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED_BUCKET)
    crowds = written(crowds.select("part", "value"), "crowded-buckets")
    halves = max_bits % 2 == 0
    calm = seated.join(crowds, ["part", "value"], "left_anti") if halves else seated
    left = calm.where("own").select("part", "value", F.col("fp").alias("a"))
    right = calm.select("part", "value", F.col("fp").alias("b"))
    pairs = left.join(right, ["part", "value"]).where("a <> b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Nodes are (kind, value): fingerprints have kind 0, the values between them kind 1.
    node = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    links = pairs.select(node(0, F.col("a")).alias("a"), node(0, F.col("b")).alias("b"))
    if halves:
        near = [_signed(flip) for t in range(max_bits // 2 + 1) for flip in combinations(range(BITS), t)]
        crowd = seated.join(crowds, ["part", "value"], "left_semi").select("fp").distinct()
        between = crowd.select("fp", F.explode(F.array(*(F.col("fp").bitwiseXOR(F.lit(x)) for x in near))).alias("mid"))
        links = links.unionByName(between.select(node(0, F.col("fp")).alias("a"), node(1, F.col("mid")).alias("b")))
    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hex digits.  ``component_id`` is the
    smallest ``doc_id`` that links of at most ``max_bits`` differing bits
    reach, the document itself included.  Texts without words, null ones too,
    have fingerprint zero and are linked by it like any other; a row without
    ``doc_id`` takes part but never names a component, which is null if no row
    of it has an id.  Repeated rows give repeated results; other columns are
    not looked at.
    """
    marked = written(fingerprints(docs, shingle), "fingerprints")
    codes = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-codes")
    links = connected_components(near_links(codes, max_bits))
    found = links.where("node.kind = 0").select(F.col("node.value").alias("fp"), "component")
    # The least node of a component stands in no row; it is a fingerprint, for kind 0 sorts first.
    labels = codes.join(found, "fp", "left").withColumn(
        "component", F.coalesce(F.col("component.value"), F.col("fp"))
    )
    firsts = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labels.join(firsts, "component").select("fp", "component_id")
    return marked.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest ``doc_id`` stays.

    Rows without ``doc_id`` cannot be told apart and all stay; rows that repeat a ``doc_id`` leave one.
    """
    firsts = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
