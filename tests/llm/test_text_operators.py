"""Operators on document texts, against brute-force versions and on odd rows."""

import hashlib
import os
import random
import re
import sys
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import bpe_stream, decontaminate, katz, simhash, token_files, toxicity
from panelcast.llm.common import written
from panelcast.llm.components import connected_components

DOCS = "doc_id long, text string, start string, fp string"  # two columns whose names clash with the operators' own
#: Made-up texts: null, empty, repeated, very long, mixed scripts.
ODD_TEXTS = [None, "", "   \n", "One two three four", "one TWO three four", "x" * 30_000, "a b " * 20_000, "Straße ÀÉ ΑΣ 日本語 👩‍👩‍👧 it's", "a\x1cb \x85 c  \n\n d", "<|endoftext|> x"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "s", None) for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "s", None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_match_a_walk(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    least = list(range(500))
    for _ in range(60):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(i, c) for i, c in enumerate(least) if i != c}


@pytest.mark.parametrize("crowded", [5_000, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", crowded)  # 3: nearly every bucket counts as crowded
    rng = random.Random(5)
    codes = []
    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            codes.append(code)
            code ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 4)))
    signed = [c - (1 << 64) if c >> 63 else c for c in set(codes)]
    got = connected_components(simhash.near_links(spark.createDataFrame([(c,) for c in signed], "fp long"), 2)).collect()
    group = {c: (0, c) for c in signed} | {r.node.value: tuple(r.component) for r in got if r.node.kind == 0}
    want = {c: c for c in signed}
    for _ in range(len(signed)):
        changed = False
        for a in signed:
            for b in signed:
                if want[a] > want[b] and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2:
                    want[a], changed = want[b], True
        if not changed:
            break
    assert group == {c: (0, w) for c, w in want.items()}


def test_fingerprints_and_groups_of_odd_rows(odd_docs, no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert simhash.near_duplicates(odd_docs).count() == len(ODD_TEXTS) + 1
    assert rows[0].fingerprint == rows[1].fingerprint == "0" * 16 and rows[2].component_id == 0
    assert rows[4].component_id == 3
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted({r.component_id for r in rows.values()})


def test_seeds_find_passages_with_swapped_words(spark, odd_docs, no_docs):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    item = words[:30]
    swapped = [w if i % 6 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(words[100:160] + item + words[200:230])), (2, " ".join(words[100:120] + swapped)), (3, " ".join(words[100:300])), (4, " ".join(item[:8] + words[300:360]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item).upper() + "."), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert set(got) == {1, 2}
    assert (got[1].doc_word, got[1].item_word, got[1].n_words, got[1].equal_share) == (60, 0, 30, 1.0)
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [3, 4]
    assert decontaminate.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.benchmark_overlaps(no_docs, benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_a_passage_is_found_whatever_texts_precede_it(spark):
    item = [f"item{i}" for i in range(60)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    for before in ([], ["w " * 100, "w"], ["", "w", "w w", ""]):
        docs = spark.createDataFrame(list(enumerate([*before, " ".join(item[25:55]), "w"])), "doc_id long, text string").coalesce(1)
        assert [tuple(r) for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()] == [(len(before), 7, 0, 25, 30, 1.0)]


def test_masks_find_every_passage_with_a_fifth_of_its_words_swapped():
    for n in range(13, 21):
        placed = [sum(1 << start + o for o in mask) for mask in decontaminate.MASKS for start in range(n - mask[-1])]
        for swapped in combinations(range(1, n - 1), n // 5):
            hidden = sum(1 << i for i in swapped)
            assert any(not hidden & p for p in placed)


def test_overlaps_match_a_comparison_of_all_alignments(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2_000)]
    items = [rng.sample(words, n) for n in (1, 2, 3, 5, 7, 8, 9, 12, 13, 14, 20, 40, 40)]
    items.append(items[-1])  # two items of one text
    docs = [[], ["w1"]]
    for _ in range(150):
        item = rng.choice(items)
        a = rng.randrange(max(1, len(item) - 12))
        part = item[a : a + rng.randrange(10, 41)]
        inner = range(1, len(part) - 1)
        for i in rng.sample(inner, min(len(inner), len(part) // 5)) if 13 <= len(part) <= 25 and rng.random() < 0.6 else []:
            part[i] = "other"
        docs.append(rng.sample(words, rng.randrange(30)) + part + rng.sample(words, rng.randrange(30)))
    docs += docs[5:9]
    want = set()
    for d, doc in enumerate(docs):
        for k, item in enumerate(items):
            least = min(13, len(item))
            for shift in range(-len(item) + 1, len(doc)):
                same = [0 <= i - shift < len(item) and doc[i] == item[i - shift] for i in range(len(doc))]
                ends = [i for i, s in enumerate(same) if s]
                if any(b - a + 1 >= least and sum(same[a : b + 1]) >= 0.8 * (b - a + 1) - 1e-9 for a in ends for b in ends if b >= a):
                    want.add((d, k))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
    got = decontaminate.benchmark_overlaps(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert len(got) == len(want) > 150 and {(r.doc_id, r.item_id) for r in got} == want
    for r in got:
        doc, item = docs[r.doc_id][r.doc_word : r.doc_word + r.n_words], items[r.item_id][r.item_word : r.item_word + r.n_words]
        assert sum(a == b for a, b in zip(doc, item, strict=True)) == round(r.equal_share * r.n_words)


def plain_spans(text):
    """The checked patterns as plain expressions, with the checks spelled out."""
    digits = lambda t: [int(c) for c in t if c in "0123456789"]
    doubled = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d)))
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and doubled(digits(t)) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    return {(*m.span(), kind) for kind, (pattern, right) in checks.items() for m in re.finditer(pattern, text) if right(m[0])}


def test_token_blocks_round_trip(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    blocks = written(token_files.token_blocks(odd_docs, path), "test-blocks")
    rows = sorted(token_files.read_tokens(blocks).collect(), key=lambda r: r.start)
    sums = {r.start: r.ids_crc32 for r in token_files.token_digests(blocks).collect()}
    texts = sorted([*enumerate(ODD_TEXTS), (3, ODD_TEXTS[3])], key=lambda r: r[0])
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, list(row.ids)) == (doc_id, start, ids)
        assert sums[start] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_tokens(token_files.token_blocks(no_docs, path)).count() == 0


def test_new_words_of_a_text_are_encoded_together():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_files.PieceTokenizer(f.read())
    plain = tokenizer.tokenizer
    texts = ["  two  spaces\n\nand a tail \t ", "two new words, and\u3000old 12 345 ones", "caf\u00e9 \u65e5\u672c \u8a9e it's 'll", " ", "", "x<|endoftext|> y"]
    wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    one_by_one, encode = [], tokenizer._ids
    tokenizer.pieces.make = lambda piece: one_by_one.append(piece) or encode(piece)
    assert [tokenizer.encode(t).tolist() for t in texts] == wanted
    assert not one_by_one


def test_known_words_are_not_encoded_again_before_a_mark():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_files.PieceTokenizer(f.read())
    plain, rng = tokenizer.tokenizer, random.Random(3)
    # Made-up texts of pieces that meet in every way.
    parts = [" ", "  ", "\n", "\t", "a", "Word", "it's", "'ll", ",", ".", ")", "\u00e9", "e\u0301", "\u3000", "12", "x,y", "\x1c", "\xa0", "\u65e5", " \n", " the"]
    for text in ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]:
        assert tokenizer.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    tokenizer.encode("some alpha beta, gamma")
    wanted = plain.encode("some alpha, beta gamma,", add_special_tokens=False).ids
    tokenizer.tokenizer = None
    assert tokenizer.encode("some alpha, beta gamma,").tolist() == wanted


def test_packed_numbers_come_back():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


def test_streamed_encoding_equals_the_library(odd_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    with open(path, encoding="utf-8") as f:
        own = bpe_stream.WordTokenizer(f.read())
    for text in [t or "" for t in ODD_TEXTS] + ["".join(rng.choice("aeh tn'") for _ in range(rng.randrange(600))) for _ in range(200)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.ids(text).tolist() == ids
        assert "".join(own.spelled(np.array(ids, np.int32))) == library.decode(ids, skip_special_tokens=False)
    word = "thehahanation" * 40
    assert list(own.encoder.encode(iter(word))) == [library.id_to_token(i) for i in library.encode(word, add_special_tokens=False).ids]
    rows = {r.doc_id: r for r in bpe_stream.token_digests(odd_docs, path).collect()}
    assert rows[0].n_tokens == 0 and rows[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    decoded = {r.doc_id: r.decoded for r in bpe_stream.encode_documents(odd_docs, path).collect()}
    assert decoded[4] == "one two three four" and decoded[0] == ""


def test_word_memory_is_bounded_in_bytes():
    made = []
    memory = bpe_stream.WordMemory(lambda word: made.append(word) or word.encode(), 100_000)
    for i in range(20_000):
        assert memory["often"] == b"often" and memory[f"word {i} " + "x" * (i % 90)][:5] == b"word "
        held = sum(sys.getsizeof(x) for part in (memory, memory.older) for entry in part.items() for x in entry) if i % 1000 == 0 else 0
        assert held <= 100_000
    assert made.count("often") == 1


def test_ids_decode_in_parts(monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        own = bpe_stream.WordTokenizer(f.read())
    ids = own.ids("Ein 日本語 text, twice: 👩‍👩‍👧 <|endoftext|>")
    whole = "".join(own.spelled(ids))
    monkeypatch.setattr(bpe_stream, "DECODED_IDS", 1)
    assert list(own.spelled(ids))[1].startswith(" ") and "".join(own.spelled(ids)) == whole
    assert own.text(ids).replace(" ", "") == "ein日本語text,twice:👩‍👩‍👧<|endoftext|>"


@pytest.mark.parametrize("min_share", [0.0, 0.05, 1.0])  # everything in memory, some of it, nothing
def test_katz_scores_and_probabilities(spark, odd_docs, no_docs, min_share):
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice(["a", "b", "b", "c", "d" + str(rng.randrange(9))]) for _ in range(12))) for i in range(80)]
    model = katz.fit_katz(spark.createDataFrame(texts, "doc_id long, text string"), min_share=min_share)
    words = {r.word: r for r in model.words.collect()}
    pairs = {(r.a, r.b): r.log_p for r in model.pairs.collect()}
    chance = lambda a, b: pairs.get((a, b), words[a].log_backoff + words[b].log_p) if b in words else words[a].log_backoff + model.log_unknown
    for context in words:
        assert abs(sum(10 ** chance(context, w) for w in [*words, None]) - 1) < 1e-9
    seen = Counter(w for _, t in texts for w in t.split())
    told = [(1, "a b c c"), (2, "B d1 d2 d3 d1"), (3, "a nowhere b"), (4, None)]
    for row in katz.score_katz(spark.createDataFrame(told, "doc_id long, text string"), model).collect():
        text = dict(told)[row.doc_id] or ""
        tokens = katz.token_hashes(text.encode()).tolist()
        before = [katz.END] + tokens
        context = lambda a, b: chance(a, b) if a in words else words[b].log_p if b in words else model.log_unknown
        assert row.score == pytest.approx(sum(map(context, before, tokens)))
        assert row.log_counts == pytest.approx(sum(np.log10(seen[w] + 1) for w in text.lower().split()) + np.log10(81))
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in words for t in tokens))
    assert katz.score_katz(odd_docs, model).count() == odd_docs.count()
    assert katz.score_katz(odd_docs, katz.fit_katz(no_docs)).where("n_known > 0").count() == 0


def test_katz_keeps_pairs_seen_once(spark):
    texts = ["a b a b a c", "a b d", "d c"]
    model = katz.fit_katz(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    tokens = [katz.END] + [w for t in texts for w in katz.token_hashes(t.encode()).tolist()]
    assert {(r.a, r.b): r.n for r in model.pairs.collect()} == Counter(zip(tokens, tokens[1:]))


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    plain, rude = [f"word{i}" for i in range(300)], ["nasty", "vile", "rotten", "awful"]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = [rng.choice(plain) for _ in range(60)] + [rng.choice(rude) for _ in range(4 * toxic)]
        rng.shuffle(words)
        docs.append((i, " ".join(words), "s", None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(docs, DOCS)
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, truth.where("doc_id < 400"))
    rows = toxicity.score_toxicity(docs, model).join(truth, "doc_id").where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in rows]) > 0.97
    assert toxicity.score_toxicity(odd_docs, model).where(F.col("score").between(0, 1)).count() == odd_docs.count()
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    nothing = toxicity.learn_toxicity(no_docs, truth.limit(0))
    assert toxicity.score_toxicity(odd_docs, nothing).where("score > 0.01").count() == 0
