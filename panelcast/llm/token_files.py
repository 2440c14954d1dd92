"""Token ids of documents in compact binary blocks.

Documents are range-partitioned by id, and each task writes its part in order
as blocks.  Within a block the token ids are ranked by frequency, so that the
common ones are small numbers.  Each rank takes 1 to 4 bytes; the lengths of
four ranks stand in one control byte, apart from the data bytes, and a table
over all control bytes gives the lengths back without a branch for each value.
The blocks are rows of a Parquet table, so Spark commits whole parts only and
a lost task writes its part again.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import Remembered, kept_in_worker, map_arrow, text_bytes

#: Tokens from which a block is closed; a document is never split.
BLOCK_TOKENS = 1_000_000
#: Encoded pieces of text that a Python worker remembers.
REMEMBERED_PIECES = 500_000
END_ID = 0

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space with the word that follows it, and the marks after its letters: the tokenizer's own pieces never reach
#: over such a border.
_PIECES = re.compile(f"[{_SPACE}]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
_LENGTHS = np.array([[(c >> (2 * k) & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)
_BLOCK = "part int, first_token long, doc_ids array<long>, n_tokens array<long>, ranked binary, control binary, data binary"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    width = int(extra.max(initial=0)) + 1
    data = values.view(np.uint8).reshape(-1, 4)[:, :width][np.arange(width) <= extra[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    width = int(lengths.max(initial=1))
    out[:, :width][np.arange(width) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _key(piece: str) -> str:
    """What a piece is remembered by: a word without the one space before it, anything else with a further space."""
    return piece[1:] if piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1 else " " + piece


def _keys(word: str) -> list[str]:
    """What the pieces of a word are remembered by; the word stands as its own key."""
    if word.isalpha():
        return [word]
    if word[-1] in ",." and word[:-1].isalpha() and word.isascii():
        return [word[:-1], " " + word[-1]]
    return list(map(_key, _PIECES(word[1:] if word[0] == " " else " " + word)))


class PieceTokenizer:
    """Token ids of texts; a piece of text that was seen lately is not encoded again."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Remembered(lambda key: self._ids(key[1:] if key[0] == " " else " " + key), REMEMBERED_PIECES)
        # A token of a byte-level tokenizer has one character for each byte that it stands for.
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        if type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel":
            self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, keys: list[str]) -> None:
        """Remember the ids of new pieces, encoded in one call, which takes longer than a short piece.

        Words are encoded as one text, and not remembered if the tokens do not end where the words end.
        """
        words, others = [k for k in keys if k[0] != " "], [k for k in keys if k[0] == " "]
        encoded = self.tokenizer.encode_batch_fast([" " + " ".join(words), *[k[1:] for k in others]], add_special_tokens=False)
        self.pieces.update((k, array("I", e.ids).tobytes()) for k, e in zip(others, encoded[1:]))
        ids = np.array(encoded[0].ids, np.uint32)
        ends, token_ends = np.cumsum([len(w.encode()) + 1 for w in words]), np.cumsum(self.sizes[ids])
        if not words or not len(ids) or token_ends[-1] != ends[-1]:
            return
        last = np.searchsorted(token_ends, ends)
        if (token_ends[last] == ends).all():
            found, cuts = ids.tobytes(), (4 * (last + 1)).tolist()
            self.pieces.update(zip(words, [found[a:b] for a, b in zip([0, *cuts], cuts)]))

    def _join(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given by the keys of their pieces."""
        pieces, older = self.pieces, self.pieces.older
        new = [k for k in dict.fromkeys(chain.from_iterable(texts)) if k not in pieces and k not in older]
        if new:
            self._learn(new)
        return [pieces[keys[0]] if len(keys) == 1 else b"".join([pieces[k] for k in keys]) for keys in texts]

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.frombuffer(self._ids(text), np.uint32)
        words = text.split(" ")
        words[0] = " " + words[0]
        pieces, older = self.pieces, self.pieces.older
        missing = [w for w in set(words) if w not in pieces]
        if missing:
            new = []
            for w in missing:
                known = older.get(w)
                if known is None:
                    new.append(w)
                else:
                    pieces[w] = known
            if any(not w or w[0] != " " and w[0].isspace() for w in new):  # a run of white space is one piece
                found = self._join([list(map(_key, _PIECES(text)))])[0]
                pieces.trim()
                return np.frombuffer(found, np.uint32)
            pieces.update(zip(new, self._join(list(map(_keys, new)))))
        found = b"".join(map(pieces.__getitem__, words))
        pieces.trim()
        return np.frombuffer(found, np.uint32)


def token_blocks(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The blocks of ``docs(doc_id, text)``: write them as Parquet, read them with ``token_digests`` or ``read_tokens``.

    Documents are in ascending order of ``doc_id``, null first; rows that
    repeat an id are ordered by text.  Each ends with the id 0, so null and
    empty texts have one token.  Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        tokenizer = kept_in_worker(PieceTokenizer, spec)
        part, written, ids, tokens, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block():
            everything = np.concatenate(tokens)
            counts = np.bincount(everything)
            ranked = np.flatnonzero(counts)
            ranked = ranked[np.argsort(-counts[ranked], kind="stable")]
            rank = np.zeros(len(counts), "<u4")
            rank[ranked] = np.arange(len(ranked))
            control, data = pack(rank[everything])
            row = [part, written, ids, [len(t) for t in tokens], ranked.astype("<u4").tobytes(), control, data]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            names = ["part", "first_token", "doc_ids", "n_tokens", "ranked", "control", "data"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                ids.append(doc_id)
                tokens.append(np.append(tokenizer.encode(text.decode("utf-8", "replace")), np.uint32(END_ID)))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    written, ids, tokens, size = written + size, [], [], 0
        if tokens:
            yield block()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_arrow(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"), run, _BLOCK, keeps=True)


def _placed(blocks: DataFrame) -> DataFrame:
    """The blocks with ``before``: the tokens of all parts before their own."""
    totals = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    totals = totals.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(totals.select("part", before.alias("before")), "part")


def _documents(batches):
    """``doc_id, start, ids`` of every document of some blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["n_tokens"], np.int64)
            ids = np.frombuffer(row["ranked"], "<u4")[unpack(row["control"], row["data"], int(lengths.sum()))]
            ends = np.cumsum(lengths)
            start = row["before"] + row["first_token"]
            yield [(d, int(start + e - n), ids[e - n : e]) for d, n, e in zip(row["doc_ids"], lengths, ends)]


def read_tokens(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, ids``: the documents of stored blocks; ``start`` counts the tokens of all documents before."""

    def run(batches):
        for docs in _documents(batches):
            d, start, ids = zip(*docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(d, pa.int64()), pa.array(start, pa.int64()), pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64()))], names=["doc_id", "start", "ids"]
            )

    return map_arrow(_placed(blocks), run, "doc_id long, start long, ids array<long>")


def token_digests(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents of stored blocks; the checksum is over 32-bit ids."""

    def run(batches):
        for docs in _documents(batches):
            rows = [(d, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for d, start, ids in docs]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_arrow(_placed(blocks), run, "doc_id long, start long, n_tokens long, ids_crc32 long")
