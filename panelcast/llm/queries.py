"""Corpus jobs over one input folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe_stream, decontaminate, exact_search, katz, nearest, perspectives, simhash, token_files, toxicity
from panelcast.llm.common import written
from panelcast.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the first document among its near copies."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids as binary blocks, and describe what reading them back gives."""
    blocks = token_files.token_blocks(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_digests(written(blocks, "token-blocks"))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return bpe_stream.token_digests(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the longest overlap for each item."""
    return decontaminate.benchmark_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def _crc(modulus: int):
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels").where(_crc(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_crc(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document under a Katz model of six sevenths of them, beside an add-one unigram model."""
    docs = read_table(spark, base_dir, "documents")
    model = katz.fit_katz(docs.where(_crc(7) != 2))
    scored = katz.score_katz(docs, model)
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    return scored.select(
        "doc_id", (_crc(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def highest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, its numbers rounded down to steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, base_dir, "embeddings").where(finite).select("vec_id", steps.alias("embedding"))
    return exact_search.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def chat_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as each of its speakers sees it."""
    return perspectives.render_perspectives(read_table(spark, base_dir, "conversations"))
