"""The corpus pipeline: from raw documents to token ids, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that
the one before it kept.  ``run`` writes each stage's result to the shared
storage, so that a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import bpe_stream, decontaminate, pii, simhash, toxicity
from panelcast.llm.common import written
from panelcast.llm.queries import tokenizer_file
from panelcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text a classifier trained on the labels does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind; ``n_chars`` counts the new text."""
    return pii.redact(docs, pii.learn_spans(docs))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe_stream.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
