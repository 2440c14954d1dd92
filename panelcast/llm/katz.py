"""A Katz backoff language model of word pairs, counted and applied with Spark.

Counts are discounted by Good-Turing estimates, and what a context loses goes
to the words not seen after it, in the proportion of their own frequency, with
a backoff weight that makes each context's probabilities sum to one.  All words
that the training texts lack are one outcome, ``unknown``.  Every pair that was
seen has a probability of its own, also one seen once.

The counts are stored tables that grow with the texts.  A score is a sum over
words and pairs: each word adds its own log probability and its backoff weight
as a context, and each pair in the table adds what it differs from backing off.
Entries that make up at least ``MIN_SHARE`` of the training tokens fit into
every task, for there can be no more than ``1 / MIN_SHARE`` of them; the values
of all others are looked up by a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.common import map_arrow, text_bytes, written

#: Share of the training tokens from which a word or pair is held in memory.
MIN_SHARE = 2.0**-22
#: Counts up to which Good-Turing estimates are used; larger counts are reliable as they are.
RELIABLE = 5
#: The token that ends every text and is the context of the first word: the hash of a space, which no word has.
END = int(np.uint64(xxh64_intdigest(b" ", 0)).astype(np.int64))


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words of a text and of its end; words are compared by 64-bit hash."""
    words = text.lower().split()
    out = np.empty(len(words) + 1, np.int64)
    out[:-1] = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words)).view(np.int64)
    out[-1] = END
    return out


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """One hash for each two neighbours; ``pair_hash`` is the same for columns."""
    bits = tokens.view(np.uint64)
    after = bits[1:] << np.uint64(23) | bits[1:] >> np.uint64(41)
    return (bits[:-1] ^ after).view(np.int64)


def pair_hash(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(F.shiftleft(b, 23).bitwiseOR(F.shiftrightunsigned(b, 41)))


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Factors for the counts 0 to ``RELIABLE``: ``(r + 1) n(r+1) / (r n(r))``, 1 where that is not below 1 or unknown."""
    out = np.ones(RELIABLE + 1)
    for r in range(1, RELIABLE + 1):
        n, after = count_of_counts.get(r, 0), count_of_counts.get(r + 1, 0)
        if n and after:
            out[r] = min(1.0, (r + 1) * after / (r * n))
    return out


def _discounted(count, factors: np.ndarray):
    """The discounted count as a column."""
    small = F.element_at(F.array(*map(F.lit, factors.tolist())), F.least(count, F.lit(RELIABLE)).cast("int") + 1)
    return F.when(count <= RELIABLE, count * small).otherwise(count.cast("double"))


def _count_of_counts(counts: DataFrame) -> dict[int, int]:
    return {r.n: r.how_many for r in counts.where(F.col("n") <= RELIABLE + 1).groupBy("n").agg(F.count("*").alias("how_many")).collect()}


@dataclass
class KatzModel:
    words: DataFrame  # word (hash), n, log_p, log_backoff
    pairs: DataFrame  # a, b (hashes), n, log_p; joined from the counts when asked for
    rare: DataFrame  # key, word_count (null for a pair), value: what is not in memory
    n_tokens: int
    n_words: int
    log_unknown: float  # log10 probability of the outcome `unknown`
    word_keys: np.ndarray  # hashes of frequent words, ascending
    word_counts: np.ndarray
    word_values: np.ndarray
    pair_keys: np.ndarray  # hashes of frequent pairs, ascending
    pair_values: np.ndarray

    def shared(self) -> dict:
        return {k: v for k, v in vars(self).items() if not isinstance(v, DataFrame)}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ascending ``keys``, and the places of those."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    seen = keys[at] == wanted
    return seen, at[seen]


def _tokens(batch) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a batch, an end before the first text, and how many each text has."""
    found = [token_hashes(t) for t in text_bytes(batch.column("text"))]
    return np.concatenate([np.array([END], np.int64), *found]), np.array([len(f) for f in found], np.int64)


def _count(batches):
    """Each word as ``a`` without ``b``, and each two neighbours, with their numbers."""
    for batch in batches:
        tokens = _tokens(batch)[0]
        word, n_word = np.unique(tokens[1:], return_counts=True)
        _, at, n_pair = np.unique(pair_hashes(tokens), return_index=True, return_counts=True)
        follower = pa.concat_arrays([pa.nulls(len(word), pa.int64()), pa.array(tokens[at + 1])])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(word, tokens[at])), follower, pa.array(np.append(n_word, n_pair))], names=["a", "b", "n"]
        )


def fit_katz(docs: DataFrame, min_share: float = MIN_SHARE) -> KatzModel:
    """Count the words and pairs of all texts of ``docs``; a null text counts as empty."""
    both = map_arrow(docs.select("text"), _count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    both = written(both, "counts")
    counts, pairs = both.where("b is null").select(F.col("a").alias("word"), "n"), both.where("b is not null")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # One more than the tokens: the outcome `unknown` keeps a share even if every count is reliable.
    p = _discounted(F.col("n"), discounts(_count_of_counts(counts))) / (n_tokens + 1)
    words = counts.withColumn("p", p)
    known = words.agg(F.coalesce(F.sum("p"), F.lit(0.0))).first()[0]

    pairs = pairs.withColumn("kept", _discounted(F.col("n"), discounts(_count_of_counts(pairs))))
    followers = pairs.join(words.select(F.col("word").alias("b"), "p"), "b")
    contexts = followers.groupBy(F.col("a").alias("word")).agg(F.sum("kept").alias("kept"), F.sum("p").alias("lower"))
    backoff = F.log10((1 - F.col("kept") / (F.col("n") + 1)) / (1 - F.col("lower")))
    words = words.join(contexts, "word", "left").select(
        "word", "n", F.log10("p").alias("log_p"), F.coalesce(backoff, F.lit(0.0)).alias("log_backoff")
    )
    words = written(words, "words")
    context = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "log_backoff")
    follower = words.select(F.col("word").alias("b"), F.col("log_p").alias("b_log_p"))
    log_p = F.log10(F.col("kept") / (F.col("a_n") + 1))
    pairs = pairs.join(context, "a").join(follower, "b").select(
        "a", "b", "n", log_p.alias("log_p"), (log_p - F.col("log_backoff") - F.col("b_log_p")).alias("value")
    )
    # There are nearly as many pairs as tokens: only what a lookup needs is stored.
    pair_rows = written(pairs.select(pair_hash(F.col("a"), F.col("b")).alias("key"), "n", F.lit(None).cast("long").alias("word_count"), "value"), "pairs")

    floor = max(1, int(np.ceil(n_tokens * min_share)))
    word_rows = words.select(F.col("word").alias("key"), "n", F.col("n").alias("word_count"), (F.col("log_p") + F.col("log_backoff")).alias("value"))
    held = [rows.where(F.col("n") >= floor).select("key", "n", "value").toArrow().sort_by("key") for rows in (word_rows, pair_rows)]
    column = lambda table, name: table[name].to_numpy()
    return KatzModel(
        words, pairs.drop("value"), word_rows.unionByName(pair_rows).where(F.col("n") < floor).drop("n"), n_tokens, n_words, float(np.log10(1 - known)),
        *(column(held[0], c) for c in ("key", "n", "value")), *(column(held[1], c) for c in ("key", "value")),
    )


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, log_counts, score`` of every row of ``docs``.

    ``score`` is the log10 probability of the text and its end, ``n_known`` the
    number of tokens that the training texts have, and ``log_counts`` the sum
    of ``log10(count + 1)``.  A null text counts as empty.  Repeated rows are
    scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.shared())

    def run(batches):
        m, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            tokens, lengths = _tokens(batch)
            words, pairs = tokens[1:], pair_hashes(tokens)
            word_held, word_at = _find(m["word_keys"], words)
            pair_held, pair_at = _find(m["pair_keys"], pairs)
            log_counts, score = np.zeros(len(words)), np.zeros(len(words))
            log_counts[word_held] = np.log10(m["word_counts"][word_at] + 1.0)
            score[word_held] = m["word_values"][word_at]
            score[pair_held] += m["pair_values"][pair_at]
            starts = np.cumsum(lengths) - lengths
            total = lambda x: np.add.reduceat(x, starts) if len(starts) else x
            asked = np.stack([~word_held, ~pair_held], axis=1)
            keys = np.stack([words, pairs], axis=1)[asked]
            ends = np.cumsum(total(asked.sum(axis=1)))
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(lengths))), batch.column("doc_id"), pa.array(lengths), pa.array(total(word_held.astype(np.int64))),
                 pa.array(total(log_counts)), pa.array(total(score)), rare],
                names=["row", "doc_id", "n_tokens", "n_known", "log_counts", "score", "rare"],
            )
            row += len(lengths)

    schema = "row long, doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partly = written(map_arrow(texts, run, schema), "partly-scored")
    rest = partly.select("row", F.explode("rare").alias("key")).join(model.rare, "key").groupBy("row").agg(
        F.count("word_count").alias("more_known"), F.sum(F.log10(F.col("word_count") + 1.0)).alias("more_counts"), F.sum("value").alias("more_score")
    )
    more = lambda name, other: F.col(name) + F.coalesce(other, F.lit(0))
    n_known = more("n_known", "more_known")
    score = more("score", "more_score") + (F.col("n_tokens") - n_known) * model.log_unknown
    return partly.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"), more("log_counts", "more_counts").alias("log_counts"), score.alias("score")
    )
