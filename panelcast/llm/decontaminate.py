"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a fixed mask over consecutive words: two texts are hashed at
the mask's positions only, so a word that was swapped at another position does
not hide the match.  A join of seeds aligns documents with benchmark items, and
the words around each hit decide whether the two really overlap.

Both sides are tables, so a benchmark may have any size.  What every task holds
is a bitmap of fixed size that tells which seeds the benchmark may have; only
the seeds that pass it, and the texts they come from, move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.common import map_arrow, text_bytes, written

#: Word offsets that count.  Together they find every stretch of 13 to 25 words in which a fifth of the words differ.
MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7), (0, 1, 2, 4, 8))
#: Items with fewer words than the shortest mask are sought as whole word sequences.
SHORTEST = 1 + min(mask[-1] for mask in MASKS)
#: Words that an overlap must span; an item with fewer words must be there as a whole.
MIN_WORDS = 13
#: Share of equal words in an overlap.
MIN_EQUAL = 0.8
#: The bitmap has two to this power bits (8 MB), two of them for each seed.  A fuller bitmap lets more seeds through and loses none.
BITMAP_POWER = 26
#: Words hashed at a time.
WORDS_AT_ONCE = 1 << 18

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _PUNCTUATION, bytes(range(97, 123)) + b" " * len(_PUNCTUATION))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.translate(_PLAIN).split()


def masks_for(n_words: int) -> list[tuple[int, ...]]:
    """The masks by which an item of so many words is found."""
    return [m for m in MASKS if m[-1] < n_words] if n_words >= SHORTEST else [tuple(range(n_words))] * (n_words > 0)


def _seeds(words: np.ndarray, at: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the words that ``mask`` counts from each place in ``at``, and of the mask itself."""
    out = np.full(len(at), sum(1 << offset for offset in mask), np.uint64)
    for offset in mask:
        out = (out ^ words[at + offset]) * _FACTOR
        out ^= out >> np.uint64(32)
    return out


class _Words:
    """The hashed words of some texts, one text after the other."""

    def __init__(self, keys: list, texts: list[list[bytes]]):
        self.keys, self.lengths = keys, np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.words = np.fromiter(map(xxh64_intdigest, chain.from_iterable(texts), repeat(0)), np.uint64, int(self.lengths.sum()))
        self.left = np.repeat(self.ends, self.lengths) - np.arange(len(self.words))  # words from here to the end of the text

    def seeds(self, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Every place where the mask fits into a text, and its seed."""
        at = np.flatnonzero(self.left > mask[-1])
        return at, _seeds(self.words, at, mask)

    def rows(self, at: np.ndarray, seeds: np.ndarray, every: bool) -> pa.RecordBatch:
        """``key, words, seeds`` of the texts that the places fall into, or of every text."""
        order = np.argsort(at, kind="stable")
        at, seeds = at[order], seeds[order]
        last = np.searchsorted(at, self.ends)
        text = np.flatnonzero(np.diff(last, prepend=0) > 0) if not every else np.arange(len(self.keys))
        begin = np.repeat(self.ends - self.lengths, np.diff(last, prepend=0))
        found = pa.StructArray.from_arrays([pa.array(seeds.view(np.int64)), pa.array(at - begin)], names=["seed", "at"])
        lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values).take(pa.array(text))
        return pa.record_batch([pa.array([self.keys[t] for t in text], pa.string()), lists(self.ends, pa.array(self.words.view(np.int64))), lists(last, found)], names=["key", "words", "seeds"])


def _hashed(batches) -> Iterator[_Words]:
    """The texts of all batches, about ``WORDS_AT_ONCE`` words at a time."""
    for batch in batches:
        keys, texts, n = [], [], 0
        for key, text in zip(batch.column("key").to_pylist(), text_bytes(batch.column("text"))):
            keys.append(key)
            texts.append(plain_words(text))
            n += len(texts[-1])
            if n >= WORDS_AT_ONCE:
                yield _Words(keys, texts)
                keys, texts, n = [], [], 0
        if keys:
            yield _Words(keys, texts)


_HASHED = "key string, words array<long>, seeds array<struct<seed: long, at: long>>"


def _keyed(table: DataFrame) -> DataFrame:
    """Texts with their digest, which stands for all copies of a text."""
    return table.where("text is not null").select(F.md5("text").alias("key"), "text")


def _item_seeds(batches):
    for some in _hashed(batches):
        places, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for mask in {m for n in set(some.lengths.tolist()) for m in masks_for(n)}:
            at, seed = some.seeds(mask)
            # A whole short item is sought, not its parts, nor short stretches of longer items.
            fits = np.repeat(some.lengths, some.lengths)[at] == len(mask) if len(mask) == mask[-1] + 1 else slice(None)
            places.append(at[fits])
            seeds.append(seed[fits])
        yield some.rows(np.concatenate(places), np.concatenate(seeds), every=True)


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The two bits of every seed, its leading ``BITMAP_POWER`` bits and as many after them, as bytes of eight bits."""
    first, second = (F.shiftrightunsigned(F.shiftleft("seed", n), 64 - BITMAP_POWER) for n in (0, BITMAP_POWER))
    slot = F.col("slot")
    pieces = seeds.select(F.explode(F.array(first, second)).alias("slot")).groupBy(F.shiftright(slot, 15).alias("piece")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
    out = np.zeros(1 << BITMAP_POWER - 3, np.uint8)
    for piece, bits in pieces.toLocalIterator():
        out[piece << 12 : piece + 1 << 12] = np.frombuffer(bits, np.uint8)
    return out


def _in_bitmap(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Places of the seeds whose two bits are both set."""
    at = np.arange(len(seeds))
    for n in (0, BITMAP_POWER):
        slot = seeds[at] << np.uint64(n) >> np.uint64(64 - BITMAP_POWER)
        at = at[(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    return at


def _alike(equal: np.ndarray) -> tuple[int, int, float] | None:
    """The longest stretch that begins and ends with an equal word and has enough of them."""
    at = np.flatnonzero(equal)
    if not len(at):
        return None
    # A stretch from at[i] to at[j] has j - i + 1 equal words; score[j + 1] - score[i] >= 0 states the share.
    begin = np.arange(len(at)) - MIN_EQUAL * at
    end = np.arange(1, len(at) + 1) - MIN_EQUAL * (at + 1)
    least = np.minimum.accumulate(begin)  # falls, so the first start that will do is found by bisection
    first = np.searchsorted(-least, -(end + 1e-9))
    ok = first <= np.arange(len(at))
    if not ok.any():
        return None
    length = np.where(ok, at + 1 - at[np.minimum(first, len(at) - 1)], 0)
    j = int(np.argmax(length))
    i = int(first[j])
    return int(at[i]), int(at[j]) + 1, float((j - i + 1) / length[j])


def _longest_stretches(batches):
    """The longest overlap along each alignment of a document and an item, if it is long enough."""
    for batch in batches:
        rows = []
        for key, item, doc_word, item_word, least, equal in zip(*(batch.column(i) if i == 5 else batch.column(i).to_pylist() for i in range(6))):
            stretch = _alike(equal.values.to_numpy(zero_copy_only=False))
            if stretch and stretch[1] - stretch[0] >= least:
                a, b, share = stretch
                rows.append((key, item, doc_word + a, item_word + a, b - a, share))
        yield pa.RecordBatch.from_pylist([dict(zip(_OVERLAP.names, row)) for row in rows], schema=_OVERLAP)


_OVERLAP = pa.schema([("key", pa.string()), ("item", pa.string()), ("doc_word", pa.int64()), ("item_word", pa.int64()), ("n_words", pa.int64()), ("equal_share", pa.float64())])


def _overlapping_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The longest overlap of each document text and item text, both named by their digests."""
    items = written(map_arrow(_keyed(benchmark).distinct(), _item_seeds, _HASHED), "benchmark-seeds")
    seeds = items.select(F.col("key").alias("item"), F.inline("seeds").alias("seed", "place"))
    short = [r[0] for r in items.where(F.size("words").between(1, SHORTEST - 1)).select(F.size("words")).distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast((_bitmap(seeds), [*MASKS, *(tuple(range(n)) for n in sorted(short))]))

    def scan(batches):
        bitmap, masks = shared.value
        for some in _hashed(batches):
            places, found = [], []
            for mask in masks:
                at, seed = some.seeds(mask)
                maybe = _in_bitmap(bitmap, seed)
                places.append(at[maybe])
                found.append(seed[maybe])
            yield some.rows(np.concatenate(places), np.concatenate(found), every=False)

    # Copies of a text are compared once.
    texts = written(map_arrow(_keyed(docs), scan, _HASHED).dropDuplicates(["key"]), "seeded-texts")
    shift = F.col("at") - F.col("place")
    lined_up = texts.select("key", F.inline("seeds").alias("seed", "at")).join(seeds, "seed").select("key", "item", shift.alias("shift")).distinct()
    doc_word, item_word = F.greatest("shift", F.lit(0)).cast("int"), F.greatest(-F.col("shift"), F.lit(0)).cast("int")
    n = F.least(F.size("words") - doc_word, F.size("item_words") - item_word)
    equal = F.zip_with(F.slice("words", doc_word + 1, n), F.slice("item_words", item_word + 1, n), lambda a, b: a == b)
    compared = lined_up.join(items.select(F.col("key").alias("item"), F.col("words").alias("item_words")), "item").join(texts.select("key", "words"), "key").select(
        "key", "item", doc_word.cast("long").alias("doc_word"), item_word.cast("long").alias("item_word"), F.least(F.size("item_words"), F.lit(MIN_WORDS)).alias("least"), equal.alias("equal")
    )
    stretches = map_arrow(compared, _longest_stretches, "key string, item string, doc_word long, item_word long, n_words long, equal_share double")
    # Most equal words first, then the earliest place.
    rank = F.struct((F.col("n_words") * F.col("equal_share")).alias("n_equal"), -F.col("doc_word"), -F.col("item_word"))
    best = stretches.groupBy("key", "item").agg(F.max_by(F.struct("doc_word", "item_word", "n_words", "equal_share"), rank).alias("best"))
    return written(best.select("key", "item", "best.*"), "benchmark-overlaps")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that overlap, with the longest overlap.

    Returns ``doc_id, item_id, doc_word, item_word, n_words, equal_share``; the
    words count from 0.  Documents without an overlap have no row, so null and
    empty texts have none.  Rows repeated in ``docs`` repeat their results, and
    items that repeat a text are all reported.  An item under ``SHORTEST`` words
    is found where all its words stand in a row.
    """
    overlaps = _overlapping_texts(docs, benchmark)
    named = lambda table, column, key: table.select(F.col(column).cast("long").alias(column), F.md5("text").alias(key))
    return named(docs, "doc_id", "key").join(overlaps, "key").join(named(benchmark, "item_id", "item"), "item").select(
        "doc_id", "item_id", "doc_word", "item_word", "n_words", "equal_share"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that overlap with a benchmark item."""
    leaked = _overlapping_texts(docs, benchmark).select("key").distinct()
    return docs.join(leaked, F.md5(docs["text"]) == leaked["key"], "left_anti")
