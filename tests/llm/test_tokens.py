"""Encoding, packing and token files against the tokenizers library; languages and neighbours against plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytune.llm import language_model, linear_bpe, packing, token_files, token_ids, vector_search
from skytune.llm.elias_fano import EliasFano

TRICKY = ["  a  b\n\n c <|endoftext|> d<|endoftext|>", "don't 's 't  'll\t x", "a \n b", "\xa0a b\xa0 c", "x\x1cy 12½²",
          "ΑΣ ΣΑΣ İstanbul", "hahahahaha!!!!??", "é ​z", "foo.,. bar,"]


def test_token_ids_equal_the_library(odd_texts, tokenizers_dir):
    path = token_ids.tokenizer_file("byte_bpe_50k.json", tokenizers_dir)
    library, encoder = Tokenizer.from_file(path), token_ids.WordEncoder(path)
    for text in [*odd_texts, *TRICKY] * 2:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_texts_encoded_together_equal_the_library(odd_texts, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(token_ids, "CHARS_AT_ONCE", 100_000)
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 500)  # words are forgotten and met again
    path = token_ids.tokenizer_file("byte_bpe_50k.json", tokenizers_dir)
    library, encoder = Tokenizer.from_file(path), token_ids.WordEncoder(path)
    texts = [*odd_texts, *TRICKY, "a b", "a"] * 2
    end = np.array([2], "<u4").tobytes()
    ids, counts = map(np.concatenate, zip(*encoder.encode_all(texts, end), strict=True))
    want = [[*library.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
    assert list(encoder.encode_all([])) == []


def test_linear_encoder_and_decoder_equal_the_library(documents, odd_texts, tokenizers_dir):
    path = token_ids.tokenizer_file("word_bpe_49k.json", tokenizers_dir)
    library, rnd = Tokenizer.from_file(path), random.Random(1)
    random_words = " ".join("".join(rnd.choice("aeinrst") for _ in range(rnd.randint(1, 30))) for _ in range(3000))
    texts = [*odd_texts, *TRICKY, random_words]
    encoded = {r.doc_id: r.ids for r in linear_bpe.encode_documents(documents(texts), path).collect()}
    for row in linear_bpe.round_trip_digests(documents(texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert encoded[row.doc_id] == ids
        text = library.decode(ids, skip_special_tokens=False)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(text))


def test_packing_places_every_token_once(spark, documents, odd_texts, tokenizers_dir):
    path = token_ids.tokenizer_file("byte_bpe_50k.json", tokenizers_dir)
    rnd = random.Random(2)
    texts = [*odd_texts, *[" ".join("word" for _ in range(rnd.randint(1, 1500))) for _ in range(300)]]
    docs = documents([*texts, (3, "one"), (None, "no id")]).repartition(5)
    rows = packing.pack_documents(spark, docs, path, keep_ids=True).collect()
    sequences, pieces = {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    library = Tokenizer.from_file(path)
    for i in (0, 1, 4, 5, 8):
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert all(r.length == packing.CAPACITY for r in own[1:])
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / packing.CAPACITY + 1
    assert packing.pack_documents(spark, documents([]), path).count() == 0


def test_a_smallest_piece_gives_way_to_two_that_fit_better():
    counts = np.zeros(101, np.int64)
    counts[[60, 25, 22, 18]] = 1  # 60 + 25 leaves a gap of 15; 22 + 18 fill the room of both
    runs = packing.fill_bins(counts, 100)
    assert sorted(runs[runs["sequence"] == 0]["length"]) == [18, 22, 60]


def test_elias_fano_gives_back_every_number():
    rnd = np.random.default_rng(3)
    for values in (np.cumsum(rnd.integers(1, 3000, 5000)), np.array([0]), np.array([7, 7, 7]), np.arange(1, 200)):
        coded = EliasFano.of(values)
        assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(len(values))]
    assert EliasFano.of(np.empty(0, np.int64)).values().tolist() == []


def test_token_files_are_in_order_and_complete(spark, documents, odd_texts, tokenizers_dir, tmp_path):
    path = token_ids.tokenizer_file("byte_bpe_50k.json", tokenizers_dir)
    texts = [*odd_texts, *TRICKY]
    docs = documents([*[(i - 5, t) for i, t in enumerate(texts)], (None, "no id")]).repartition(4)
    files = token_files.write_token_files(spark, docs, path, str(tmp_path / "tokens"))
    library, at = Tokenizer.from_file(path), 0
    rows = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    for doc_id, text in [(None, "no id"), *[(i - 5, t) for i, t in enumerate(texts)]]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(rows[doc_id]) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    first = token_files.TokenFile.open(files.orderBy("part").first().path)
    assert first.tokens(0).tolist() == [*library.encode("no id", add_special_tokens=False).ids, token_files.END_ID]
    empty = token_files.write_token_files(spark, documents([]), path, str(tmp_path / "none"))
    assert token_files.read_token_files(empty).count() == 0


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language_model.document_languages(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def plain_ppm(text, context, symbol):
    """Probability of a symbol by the counts in ``text``, from the longest context down, one symbol at a time."""
    size, order = language_model.SIZE, len(context)
    after = Counter(text[i + order] for i in range(3 - order, len(text) - order) if text[i:i + order] == context)
    shorter = (lambda s: plain_ppm(text, context[1:], s)) if order else lambda s: 1 / size
    if not after:
        return shorter(symbol)
    total = sum(after.values()) + len(after)
    if symbol in after:
        return after[symbol] / total
    return len(after) / total * shorter(symbol) / (1 - sum(map(shorter, after)))


def test_code_lengths_equal_plain_ppm():
    text, size = "the cat and the hat, the other cat", language_model.SIZE
    window, n = np.unique(language_model.windows(text), return_counts=True)
    tree = language_model.context_tree(window, n.astype(float))
    symbols = [0, 0, 0, *language_model.SYMBOL[np.frombuffer(text.encode(), np.uint8)].tolist()]
    for before in ("the", " ca", "xyz", "hat", "xth"):
        context = language_model.SYMBOL[np.frombuffer(before.encode(), np.uint8)].tolist()
        base = ((context[0] * size + context[1]) * size + context[2]) * size
        p = np.exp2(-language_model.code_lengths(tree, base + np.arange(size)))
        assert np.allclose(p, [plain_ppm(symbols, context, s) for s in range(size)]) and np.isclose(p.sum(), 1)


def test_odd_texts_have_no_language(spark, documents, odd_texts):
    trees = language_model.learn_languages(spark, documents(["the cat and the hat", "the other cat"]).unionByName(
        documents(["der hund und die katze"]).withColumn("lang", F.lit("de"))))
    got = {r.doc_id: r for r in language_model.identify_languages(documents([*odd_texts, "12 34", "the hat"]), trees).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 10, 11)] == ["und"] * 4 + ["en"]
    assert language_model.identify_languages(documents([]), trees).count() == 0
    nothing = language_model.learn_languages(spark, documents([]))
    assert {r.lang_pred for r in language_model.identify_languages(documents(["a b"]), nothing).collect()} == {"und"}


def test_neighbours_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(600, 12)).astype(np.float32).astype(float)
    x[50:60] = x[40]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 12, 1), (1002, [float("nan")] * 12, 1), (1003, [None] * 12, 1), (None, [1.0] * 12, 1),
           (1005, [9.0] * 5, 1), (1006, [9.0] * 19, 1)]  # other lengths: never compared with the rest
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, rank int").repartition(3)
    got = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 600, 10))
    for q, found in got.items():
        scores = vector_search.inner_products(np.repeat(x[q:q + 1], 600, axis=0), x)
        want = [(int(i), float(scores[i])) for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        assert [found[k] for k in range(1, 21)] == want
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
