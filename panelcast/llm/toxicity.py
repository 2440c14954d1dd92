"""Toxicity scores by weak supervision.

Lexicons mined from labelled documents become voters: each fires on a text
that uses its entries densely.  A generative label model estimates from the
votes how often each voter fires on toxic and on clean texts and which voters
repeat each other, and turns votes into posterior labels.  A linear classifier
trained on the posteriors then scores every text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, text_bytes, written

#: Labelled documents to learn from, taken in the order of a hash of their id.
MAX_LABELLED = 10_000
#: Lexicon voters; entries are dealt to them by rank, so each holds strong and weak ones.
VOTERS = 24
#: Share of each lexicon entry's uses that toxic texts must have over clean ones, as a log ratio.
MIN_LOG_RATIO = 1.5
MIN_TOXIC_DOCS = 4
MAX_ENTRIES = 2_000
#: Bytes of a word's beginning that stand for its family.
STEM = 6

_DROP = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"
_WORDS = bytes.maketrans(_DROP, b" " * len(_DROP))


def lower_words(text: bytes) -> list[bytes]:
    """Lower-cased words without ASCII punctuation and digits."""
    return (text.lower() if text.isascii() else text.decode("utf-8", "replace").lower().encode()).translate(_WORDS).split()


@dataclass
class ToxicityModel:
    words: dict[bytes, tuple[int, float]]  # entry: voter and weight
    stems: dict[bytes, tuple[int, float]]
    weights: np.ndarray
    bias: float

    def densities(self, text: bytes) -> np.ndarray:
        """For each voter the weight of its entries in the text against the square root of the length."""
        words, out = lower_words(text), np.zeros(VOTERS)
        get, stem = self.words.get, self.stems.get
        for voter, weight in [x for w in words if (x := get(w))] + [x for w in words if (x := stem(w[:STEM]))]:
            out[voter] += weight
        return out / np.sqrt(len(words) + 5.0)

    def score(self, text: bytes) -> float:
        z = float(features(self.densities(text)[None, :])[0] @ self.weights + self.bias)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def features(densities: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: the capped density of each voter, of all together, and the share of voters that fire."""
    total = densities.sum(axis=1, keepdims=True)
    return np.hstack([np.minimum(densities, 1.0), np.minimum(total, 3.0), (densities > 0).mean(axis=1, keepdims=True)])


def _mine_lexicon(sample: DataFrame) -> list[tuple[bytes, bool, float]]:
    """``(entry, is a stem, weight)`` of the words and word beginnings that toxic texts favour, best first."""

    def run(batches):
        for batch in batches:
            uses, docs, total = [Counter(), Counter()], [Counter(), Counter()], [0, 0]
            for label, text in zip(batch.column("toxic").to_pylist(), text_bytes(batch.column("text"))):
                words = lower_words(text)
                entries = [(w, False) for w in words] + [(w[:STEM], True) for w in words]
                uses[label].update(entries)
                docs[label].update(set(entries))
                total[label] += len(words)
            keys = [*{*uses[0], *uses[1]}]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys] + [None], pa.binary()), pa.array([k[1] for k in keys] + [False])]
                + [pa.array([c[k] for k in keys] + [x]) for c, x in ((uses[0], total[0]), (uses[1], total[1]), (docs[1], MIN_TOXIC_DOCS))],
                names=["entry", "stem", "clean", "toxic", "toxic_docs"],
            )

    counts = map_arrow(sample, run, "entry binary, stem boolean, clean long, toxic long, toxic_docs long").groupBy("entry", "stem").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic", "toxic_docs"))
    )
    counts = written(counts.where(F.col("toxic_docs") >= MIN_TOXIC_DOCS), "toxic-words")
    n_clean, n_toxic = (counts.where("entry is null").agg(F.sum("clean"), F.sum("toxic")).first() or (0, 0))
    if not n_clean or not n_toxic:
        return []
    weight = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((F.col("clean") + 2.0) / n_clean)
    rows = (
        counts.where("entry is not null").withColumn("weight", weight).where(F.col("weight") > MIN_LOG_RATIO)
        .orderBy(F.desc(F.col("weight") * F.log(F.col("toxic_docs") + 1.0)), "entry", "stem").limit(MAX_ENTRIES).collect()
    )
    return [(bytes(r.entry), r.stem, r.weight) for r in rows]


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Chance that each text is toxic, by expectation maximisation over the voters and the given label.

    The given label is one more voter with errors of its own.  Two voters that
    fire together more often than their class explains share their evidence:
    each counts by one over the sum of its correlations.
    """
    all_votes = np.hstack([votes, labels[:, None]]).astype(float)
    post = np.clip(labels.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip(post.mean(), 1e-3, 1 - 1e-3)
        rate = [(1 + p @ all_votes) / (2 + p.sum()) for p in (1 - post, post)]
        centred = all_votes - np.outer(1 - post, rate[0]) - np.outer(post, rate[1])
        spread = np.sqrt((centred**2).mean(axis=0)) + 1e-6
        related = np.clip((centred.T @ centred) / len(centred) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 1)
        related[related < 0.1] = 0
        share = 1 / related.sum(axis=0)
        fired, quiet = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        z = np.log(prior / (1 - prior)) + (all_votes * fired + (1 - all_votes) * quiet) @ share
        post = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return post


def _fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1e-3, steps: int = 40) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge * len(x))
    keep[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(keep), x.T @ (target - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the voters, the label model and the classifier to labelled documents.

    ``labels`` has ``doc_id, toxic``; rows with a null in either are ignored,
    and an id that is labelled twice counts by its highest label.  At most
    ``max_labelled`` documents are used.  Without a toxic and a clean example
    the model gives every text the share of toxic labels (0 without labels).
    """
    picked = (
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = written(texts.join(F.broadcast(picked), "doc_id").select("toxic", "text"), "labelled-texts")
    lexicon = _mine_lexicon(sample)
    entries: list[dict] = [{}, {}]
    for rank, (entry, stem, weight) in enumerate(lexicon):
        entries[stem][entry] = rank % VOTERS, weight
    model = ToxicityModel(*entries, np.zeros(VOTERS + 2), 0.0)

    def run(batches):
        for batch in batches:
            found = [model.densities(t) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([d.tolist() for d in found], pa.list_(pa.float64()))], names=["toxic", "d"])

    rows = map_arrow(sample, run, "toxic int, d array<double>").toPandas()
    given = rows.toxic.to_numpy(float)
    if not lexicon:
        share = float(np.clip(given.mean() if len(given) else 0, 1e-6, 1 - 1e-6))
        model.bias = float(np.log(share / (1 - share)))
        return model
    densities = np.array(rows.d.tolist())
    model.weights, model.bias = _fit_linear(features(densities), label_posteriors(densities > 0.1, given))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``; a null text is scored like an empty one."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.score(t) for t in text_bytes(batch.column("text"))], pa.float64())], names=["doc_id", "score"]
            )

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([model.score(t) < threshold for t in text_bytes(batch.column("text"))], pa.bool_()))

    return map_arrow(docs, run, docs.schema)
