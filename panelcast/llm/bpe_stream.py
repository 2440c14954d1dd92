"""Byte-pair encoding and decoding as streams of bounded memory.

The encoder reads one symbol at a time.  For every prefix it knows the last
token of the prefix's encoding; the encoding of a longer text runs through one
of the prefixes that end within the last ``lookahead`` symbols, where the
lookahead is the length of the longest token that the merge list makes.  What
the encodings of all those prefixes share can therefore never change again: it
is emitted and forgotten.  Decoding starts from the ids alone: each is looked up
in the vocabulary, and a state machine turns the tokens into text as they come,
holding no more than an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import kept_in_worker, map_arrow, text_bytes

#: Bytes of encoded words that a Python worker remembers, and pairs of tokens known to stay apart or not.
WORD_MEMORY, PAIR_MEMORY = 56_000_000, 200_000
#: Ids that are decoded at a time.
DECODED_IDS = 65_536
_WORD = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


_BYTES = {letter: b for b, letter in enumerate(byte_letters())}


class MergeEncoder:
    """Encodes a stream of symbols by a merge list, emitting each token once it is stable."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.made_of = {a + b: (a, b, rank) for rank, (a, b) in enumerate(merges)}
        self.lookahead = max([1, *(len(a) + len(b) - len(word_end) * b.endswith(word_end or "\0") for a, b in merges)])
        self._stays: dict[tuple[str, str], bool] = {}
        # Tokens whose own text is encoded as this one token; parts come before what is made of them.
        self._whole = {t for t in vocabulary if t not in self.made_of}
        for (a, b), rank in self.merges.items():
            if a in self._whole and b in self._whole and self._meet(a, b, rank, rank) is None:
                self._whole.add(a + b)
        self._tree: dict = {}  # the whole tokens, letter by letter
        for token in self._whole:
            ends = bool(word_end) and token.endswith(word_end)
            node = self._tree
            for letter in token[: len(token) - len(word_end) * ends]:
                node = node.setdefault(letter, {})
            if ends or not word_end:
                node["whole at the end"] = token
            if not ends:
                node["whole"] = token

    def _meet(self, a: str, b: str, a_ends: int, b_ends: int) -> int | None:
        """The rank of a merge across the border of two tokens that comes before they are merged or complete.

        The merges inside the tokens are undone from the last to the first,
        looking each time at the parts that then stood at the border.
        """
        joined = a_ends if a_ends == b_ends < len(self.merges) else -1
        while True:
            rank = self.merges.get((a, b))
            if rank is not None and rank != joined and rank < a_ends and rank <= b_ends:
                return rank
            a_made, b_made = self.made_of.get(a), self.made_of.get(b)
            if a_made is None and b_made is None:
                return None
            if b_made is None or a_made is not None and a_made[2] > b_made[2]:
                a, a_ends = a_made[1], a_made[2]
            else:
                b, b_ends = b_made[0], b_made[2]

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their texts are encoded together."""
        known = self._stays.get((left, right))
        if known is None:
            if len(self._stays) > PAIR_MEMORY:
                self._stays.clear()
            known = self._stays[left, right] = self._meet(left, right, len(self.merges), len(self.merges)) is None
        return known

    def encode(self, letters: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, given letter by letter."""
        window, last, begin = "", [""], 0  # letters not emitted yet; the last token of each prefix of them
        before = ""  # the token emitted last
        held = None
        for letter in letters:
            if held is not None:
                window += held
                last.append(self._last_token(window, last, before, ""))
                if len(window) > 4 * self.lookahead:
                    stable = self._shared(last)
                    tokens = self._trace(last, stable)
                    if tokens:
                        yield from tokens
                        before, window, last = tokens[-1], window[stable:], [""] + last[stable + 1 :]
            held = letter
        if held is not None:
            window += held
            last.append(self._last_token(window, last, before, self.word_end))
            yield from self._trace(last, len(last) - 1)

    def _last_token(self, window: str, last: list[str], before: str, end: str) -> str:
        n = len(window)
        for start in range(max(0, n - self.lookahead), n):
            token = window[start:] + end
            if token in self._whole:
                left = last[start] if start else before
                if (left or not start) and (not left or self._side_by_side(left, token)):
                    return token
        return ""  # no encoding ends here: a later prefix leaps over it

    def encode_word(self, word: str) -> list[str]:
        """The tokens of a whole word: ``encode`` without its bookkeeping where nothing would be emitted early."""
        n = len(word)
        if n > 4 * self.lookahead:
            return list(self.encode(word))
        stays, last = self._stays, [""] * (n + 1)
        for start in range(n):
            left = last[start]
            if start and not left:
                continue
            node = self._tree
            for end in range(start, n):
                node = node.get(word[end])
                if node is None:
                    break
                token = node.get("whole" if end < n - 1 else "whole at the end")
                if token is None or last[end + 1]:
                    continue
                if start:
                    apart = stays.get((left, token))
                    if not (self._side_by_side(left, token) if apart is None else apart):
                        continue
                last[end + 1] = token
        return self._trace(last, n)

    def _length(self, token: str) -> int:
        return len(token) - len(self.word_end) if self.word_end and token.endswith(self.word_end) else len(token)

    def _shared(self, last: list[str]) -> int:
        """The furthest place that the encodings of all prefixes within the lookahead run through."""
        n = len(last) - 1
        paths = {p for p in range(n - self.lookahead + 1, n + 1) if last[p]}
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(furthest - len(last[furthest]))
        return paths.pop()

    def _trace(self, last: list[str], place: int) -> list[str]:
        out = []
        while place:
            out.append(last[place])
            place -= self._length(last[place])
        return out[::-1]


class TextDecoder:
    """Turns byte-level tokens into text as they come; keeps only the bytes of an unfinished character."""

    def __init__(self, word_end: str = "", errors: str = "replace"):
        self.word_end = word_end
        self.bytes = _BYTES
        self.utf8 = codecs.getincrementaldecoder("utf-8")(errors)

    def feed(self, token: str) -> str:
        ends = bool(self.word_end) and token.endswith(self.word_end)
        letters = token[: -len(self.word_end)] if ends else token
        return self.utf8.decode(bytes([self.bytes[c] for c in letters])) + " " * ends

    def finish(self) -> str:
        return self.utf8.decode(b"", True)


class SpellingDecoder:
    """Turns ids into their tokens' spellings, apart by one space, as a tokenizer file without a decoder asks for."""

    def __init__(self, tokens: np.ndarray):
        self.tokens, self.begun = tokens, False

    def feed(self, ids: np.ndarray) -> str:
        text = " ".join(self.tokens[ids])
        if self.begun and len(ids):
            text = " " + text
        self.begun = self.begun or len(ids) > 0
        return text


class WordMemory(dict):
    """Results of a function by word, in about ``limit`` bytes; what was not asked for lately is forgotten first."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.size, self.older = make, limit, 0, {}

    def __missing__(self, word: str) -> bytes:
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        self.size += sys.getsizeof(word) + sys.getsizeof(value) + 60  # the last for the entry itself
        if self.size > self.limit // 2:
            self.older = dict(self)
            self.clear()
            self.size = 0
        self[word] = value
        return value


class WordTokenizer:
    """A lower-casing tokenizer with word ends, read from the text of its JSON file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        if spec.get("decoder"):
            raise ValueError("the tokenizer file names a decoder, which this tokenizer does not follow")
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocabulary = model["vocab"]
        self.encoder = MergeEncoder(self.vocabulary, [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        self.letters = byte_letters()
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known = WordMemory(self._encode_word, WORD_MEMORY)
        named = self.vocabulary | self.special
        self.tokens = np.full(max(named.values()) + 1, "", object)
        self.texts = self.tokens.copy()
        self.numerals = np.array([str(n) for n in range(len(self.tokens))], object)
        for token, number in named.items():
            self.tokens[number] = token
            self.texts[number] = self._whole_text(token)

    def _whole_text(self, token: str) -> str | None:
        """The text of a token by itself, or None if it begins or ends within a character."""
        decoder = TextDecoder(self.encoder.word_end, "strict")
        try:
            return decoder.feed(token) + decoder.finish()
        except UnicodeDecodeError:
            return None

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word's tokens, four bytes each; marks and digits split a word into pieces."""
        pieces = [word] if word.isalpha() else self.pieces(word)
        if len(pieces) > 1:
            return b"".join(map(self.known.__getitem__, pieces))
        letters = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        return array("i", [self.vocabulary[t] for t in self.encoder.encode_word(letters)]).tobytes()

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # each letter is lower-cased by itself
        text = text.lower()
        return _WORD.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text's tokens."""
        parts = self.at_special.split(text) if self.at_special and "<|" in text else [text]
        words = []
        for part in parts:
            if part in self.special:
                words.append(array("i", [self.special[part]]).tobytes())
            else:
                words += map(self.known.__getitem__, self._words(part))
        return np.frombuffer(b"".join(words), np.int32)

    def decimals(self, ids: np.ndarray) -> str:
        """Decimal ids, joined by a space."""
        return " ".join(self.numerals[ids])

    def text(self, ids: np.ndarray) -> str:
        """What the tokens say: their bytes as text, words apart by one space."""
        texts = self.texts[ids].tolist()
        if None not in texts:
            return "".join(texts)
        decoder = TextDecoder(self.encoder.word_end)
        return "".join(map(decoder.feed, self.tokens[ids])) + decoder.finish()

    def spelled(self, ids: np.ndarray) -> Iterator[str]:
        """What the tokenizer file decodes ids to, part by part."""
        decoder = SpellingDecoder(self.tokens)
        for start in range(0, len(ids), DECODED_IDS):
            yield decoder.feed(ids[start : start + DECODED_IDS])


def _read_spec(docs: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row: the token ids of the text and the text that they decode to.

    A null text counts as empty and has no ids.  Decoding gives the normalised
    text: lower case, words and marks apart by one space.
    """
    shared = _read_spec(docs, tokenizer_file)

    def run(batches):
        tokenizer = kept_in_worker(WordTokenizer, shared)
        for batch in batches:
            for row, text in enumerate(text_bytes(batch.column("text"))):
                ids = tokenizer.ids(text.decode("utf-8", "replace"))
                decoded = pa.array([tokenizer.text(ids).rstrip(" ")])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, 1), pa.array([ids], pa.list_(pa.int32())), decoded], names=["doc_id", "ids", "decoded"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, ids array<int>, decoded string", keeps=True)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row, to compare encodings without moving them.

    The digests are of the decimal ids joined by one space, and of what the
    tokenizer file decodes these ids to.  A null text counts as empty.
    """
    shared = _read_spec(docs, tokenizer_file)

    def run(batches):
        tokenizer = kept_in_worker(WordTokenizer, shared)
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column("text")):
                ids, decoded = tokenizer.ids(text.decode("utf-8", "replace")), hashlib.sha256()
                for part in tokenizer.spelled(ids):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(tokenizer.decimals(ids).encode()).hexdigest(), decoded.hexdigest()))
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return map_arrow(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", keeps=True
    )
