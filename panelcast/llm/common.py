"""Helpers shared by the corpus operators: reading texts in tasks and writing tables between steps."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.sources.package import ship_package
from panelcast.sources.store import run_path, write_parquet

#: White space between words: the space and the code points 9 to 13.
WORD_SPACE = b" \t\n\v\f\r"


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null counts as empty."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""


def map_arrow(df: DataFrame, run, schema: str, keeps: bool = False) -> DataFrame:
    """``mapInArrow`` with this library importable on every executor.

    Python workers live on from step to step.  Unless ``run`` itself ``keeps``
    something in them, its tasks first let go of what earlier steps kept there.
    """
    ship_package(df.sparkSession)

    def task(batches):
        if not keeps:
            forget_kept()
        return run(batches)

    return df.mapInArrow(task, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared storage and read back, so that lost executors redo no earlier step."""
    return write_parquet(df, run_path(df.sparkSession, name))


def ordered_digests(df: DataFrame, key: str, order: list[str], text: str, separator: str = "") -> DataFrame:
    """``key, sha256``: the digest of each key's texts, joined by ``separator`` in the given order.

    A digest must see all bytes in turn, so the rows of a key are read by one
    task; it holds one batch of them at a time.  A null text counts as empty.
    """

    def run(batches):
        now, digest = None, None
        for batch in batches:
            done = []
            for k, said in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if digest is None or k != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = k, hashlib.sha256(said)
                else:
                    digest.update(between + said)
            if done:
                yield pa.record_batch([pa.array([d[0] for d in done], batch.schema.field(0).type), [d[1] for d in done]], names=[key, "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([now], batch.schema.field(0).type), [digest.hexdigest()]], names=[key, "sha256"])

    between = separator.encode()
    rows = df.repartition(key).sortWithinPartitions(key, *order).select(key, text)
    return map_arrow(rows, run, f"`{key}` {df.schema[key].dataType.simpleString()}, sha256 string")


class Remembered(dict):
    """Results of a function by argument, holding at most twice ``limit`` of them.

    Call ``trim`` now and then: what was not asked for since the last but one trim is forgotten.
    """

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()


_KEPT: dict = {}


def kept_in_worker(make, shared):
    """``make(shared.value)``, made once in each Python worker and used by its later tasks too."""
    key = make, hash(shared.value)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make(shared.value)
    return _KEPT[key]


def forget_kept() -> None:
    """Let go of what ``kept_in_worker`` keeps in this worker."""
    _KEPT.clear()
