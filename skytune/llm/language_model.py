"""Language identification by prediction by partial matching (PPM) over bytes.

For each language a tree of byte contexts gives the exact length of a text's
code.  The language with the shortest code is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.llm.blocks import in_blocks
from skytune.session import materialize
from skytune.sources.tables import table_file

ORDER = 3
DOCS_PER_LANGUAGE = 2000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BLOCK = 1 << 20  # characters looked at together


def _symbols() -> np.ndarray:
    """Fold bytes to symbols: letters regardless of case; white space, digits and signs are one each."""
    table = np.zeros(256, np.uint8)  # 0: white space and control characters
    for byte in range(33, 256):
        c = chr(byte).lower()
        table[byte] = byte - 128 + 29 if byte > 127 else ord(c) - 97 + 3 if c.isalpha() else 1 if c.isdigit() else 2
    return table


SYMBOL = _symbols()
SIZE = int(SYMBOL.max()) + 1


def windows(text: str) -> np.ndarray:
    """Each symbol of a text with the three before it, as one number; white space stands before the text."""
    s = np.concatenate([np.zeros(ORDER, np.int64), SYMBOL[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]])
    return ((s[:-3] * SIZE + s[1:-2]) * SIZE + s[2:-1]) * SIZE + s[3:]


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted array, and which of them are there."""
    at = np.searchsorted(known, keys).clip(max=len(known) - 1)
    return at, known[at] == keys


@dataclass(frozen=True)
class Contexts:
    """What one language has seen after contexts of one length: sorted numbers, each with its bits.

    A window is a context and the symbol after it.  ``escape`` is what a symbol
    costs that never stood there, on top of its cost in the shorter context.
    """

    windows: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


def context_tree(window: np.ndarray, n: np.ndarray) -> list[Contexts]:
    """One language's frozen statistics, by length of context from 0, from counts of windows of four symbols.

    A symbol seen k times of n, among q different ones, gets k / (n + q).  The
    escape q / (n + q) goes to the unseen ones, shared out as in the shorter
    context, from which the seen ones are left out.
    """
    tree: list[Contexts] = []
    for order in range(ORDER + 1):
        seen, at = np.unique(window % SIZE ** (order + 1), return_inverse=True)
        contexts, of = np.unique(seen // SIZE, return_inverse=True)
        count = np.bincount(at, n)
        total, kinds = np.bincount(of, count), np.bincount(of)
        shorter = np.exp2(-tree[-1].bits[_find(tree[-1].windows, seen % SIZE ** order)[0]]) if tree else \
            np.full(len(seen), 1 / SIZE)
        left = 1 - np.bincount(of, shorter)
        escape = np.where((kinds < SIZE) & (left > 0), kinds, 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            cost = np.where(escape > 0, -np.log2(escape / (total + escape) / left), 0)
        tree.append(Contexts(seen, -np.log2(count / (total + escape)[of]), contexts, cost))
    return tree


def code_lengths(tree: list[Contexts], window: np.ndarray) -> np.ndarray:
    """Bits for the last symbol of each window: from the longest context that it was seen in, plus the escapes."""
    total, left = np.zeros(len(window)), np.arange(len(window))
    for order in range(ORDER, -1, -1):
        known, keys = tree[order], window[left] % SIZE ** (order + 1)
        at, hit = _find(known.windows, keys)
        total[left[hit]] += known.bits[at[hit]]
        left, keys = left[~hit], keys[~hit]
        at, hit = _find(known.contexts, keys // SIZE)
        total[left[hit]] += known.escape[at[hit]]
    total[left] += np.log2(SIZE)
    return total


def learn_languages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, list[Contexts]]:
    """A context tree per language, from about ``docs_per_language`` labelled documents each.

    They are chosen by a hash of their ids where the table is read, so other
    texts are not moved.  All that they hold is kept: the driver gets one row
    per language and distinct window of four symbols.  Rows without text or
    language teach nothing; without any other row there are no languages.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    shares = materialize(spark, labelled.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share")),
                         "language-shares")
    chosen = labelled.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for block in in_blocks(texts, BLOCK):
                    window, n = np.unique(np.concatenate([windows(text) for text in block]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "window": window, "n": n})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, window long, n long")
    summed = counts.groupBy("lang", "window").agg(F.sum("n").alias("n")).toPandas()
    return {lang: context_tree(own["window"].to_numpy(np.int64), own["n"].to_numpy(np.float64))
            for lang, own in summed.groupby("lang")}


def predict(trees: dict[str, list[Contexts]], texts: list[str]) -> Iterator[tuple[str, float]]:
    """For each text the language with the shortest code, and its share of the probability of all of them."""
    found = [windows(text) for text in texts]
    ends = np.cumsum([len(w) for w in found])
    place, distinct = pd.factorize(np.concatenate(found))
    total = []
    for tree in trees.values():
        sums = np.concatenate([[0], np.cumsum(code_lengths(tree, distinct)[place])])[np.concatenate([[0], ends])]
        total.append(np.diff(sums))
    languages = list(trees)
    for text, bits in zip(texts, np.transpose(total) if total else [None] * len(texts), strict=True):
        if bits is None or not LETTER.search(text):
            yield UNKNOWN, 0.0
        else:
            best = int(bits.argmin())
            yield languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def identify_languages(docs: DataFrame, trees: dict[str, list[Contexts]], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned.  An empty table gives no rows.  Other columns
    are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the documents learned from

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for block in in_blocks(batch["text"], BLOCK) for row in predict(sent.value, block)]
            result = pd.DataFrame(rows, columns=["lang_pred", "score"])
            result.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield result

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of documents that learning never sees; rows without an id belong to it."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of the whole ``documents`` table, learned from the documents that are not held out."""
    docs = spark.read.parquet(table_file(base_dir, "documents"))
    found = identify_languages(docs, learn_languages(spark, docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
