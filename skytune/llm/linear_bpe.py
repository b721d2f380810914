"""Byte-pair encoding in linear time, and decoding through an offset table.

The encoder takes the longest token at each position and steps back when it
doesn't stand beside its neighbour: two tokens may stand side by side only if
encoding their joined text gives exactly these two.  A sequence of which all
neighbours are compatible is the one that merging pairs by rank would give.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.llm.token_ids import byte_letters, tokenizer_file
from skytune.sources.tables import table_file

WORD_END = "</w>"
LAST = 1 << 16  # added to a word's last letter, so that tokens with a word end are plain strings
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# White space as tokenizers see it; str.split() also cuts at the four separators below.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHED_WORDS = 250_000
IDS_AT_ONCE = 1 << 18


class OffsetTable:
    """Strings by number in one block of bytes; ids turn into joined text without a lookup each."""

    def __init__(self, strings: list[str]):
        coded = [s.encode("utf-8") + b" " for s in strings]
        self.block = np.frombuffer(b"".join(coded), np.uint8)
        self.lengths = np.array([len(c) for c in coded], np.int32)
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def joined(self, ids: np.ndarray) -> Iterator[bytes]:
        """The strings of ``ids`` with a space between them, in parts."""
        for at in range(0, len(ids), IDS_AT_ONCE):
            some = ids[at:at + IDS_AT_ONCE]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths, dtype=np.int64)
            text = self.block[np.repeat(self.starts[some] - ends + lengths, lengths) + np.arange(ends[-1])]
            yield text[:-1].tobytes() if at + IDS_AT_ONCE >= len(ids) else text.tobytes()


class LinearBpe:
    """Encoder and decoder for a lower-casing BPE tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.merged = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}
        self.halves = {joined: pair for pair, joined in self.merged.items()}
        if list(self.merged.values()) != sorted(self.halves):
            raise ValueError(f"{path}: token ids must rise in the order of merges")
        keys = {self._key(token): i for token, i in vocabulary.items()}
        self.length = {i: len(key) for key, i in keys.items()}
        self.shorter = {i: next((keys[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in keys), None)
                        for key, i in keys.items()}
        self.automaton = ahocorasick.Automaton()
        for key, i in keys.items():
            self.automaton.add_word(key, i)
        self.automaton.make_automaton()
        self.added = {content: np.array([i], np.uint32).tobytes() for content, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        names = {i: token for token, i in (vocabulary | added).items()}
        self.names = OffsetTable([names.get(i, "") for i in range(max(names) + 1)])
        self.decimals = OffsetTable([str(i) for i in range(max(names) + 1)])
        self.letters = byte_letters()
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _key(token: str) -> str:
        if token.endswith(WORD_END) and token != WORD_END:
            token = token.removesuffix(WORD_END)
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first; no pair across the border may have come earlier."""
        limit = len(self.length) + 1
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            newest = max(left, right)
            if newest not in self.halves:
                return True
            if left > right:
                limit, left = left, self.halves[left][1]
            else:  # of equal merges, the one further left comes first
                limit, right = right + 1, self.halves[right][0]

    def _piece(self, piece: str) -> bytes:
        """Token ids of one piece of text within which pairs merge."""
        letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        letters = letters[:-1] + chr(ord(letters[-1]) + LAST)
        tokens = [token for _, token in self.automaton.iter_long(letters)]
        if not all(map(self.compatible, tokens, tokens[1:])):
            tokens = self._with_steps_back(letters)
        return array("I", tokens).tobytes()

    def _with_steps_back(self, letters: str) -> list[int]:
        """Tokens of a piece in which the longest ones don't all stand beside their neighbours."""
        length, shorter, compatible, end = self.length, self.shorter, self.compatible, len(letters)
        longest: list[int | None] = [None] * (end + 1)
        for last, token in self.automaton.iter(letters):  # by rising end: the last one found is the longest
            longest[last + 1 - length[token]] = token
        tokens: list[int] = []
        dead, at = set(), 0
        token = longest[0]
        while at < end:
            while token is not None and (at + length[token] in dead or tokens and not compatible(tokens[-1], token)):
                token = shorter[token]
            if token is None:  # nothing fits here: take back the token before
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
            else:
                tokens.append(token)
                at += length[token]
                token = longest[at]
        return tokens

    def _word(self, word: str) -> bytes:
        # Lower-casing goes letter by letter, without the special form of a final sigma.
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        coded = []
        for piece in [plain] if plain.isalpha() else PIECE.findall(plain):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.pieces[piece] = self._piece(piece)
            coded.append(ids)
        return b"".join(coded)

    def _plain(self, text: str) -> bytes:
        words = WHITE_SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()
        for known in (self.words, self.pieces):
            if len(known) > CACHED_WORDS:
                known.clear()
        coded = list(map(self.words.get, words))
        if None in coded:
            for i, ids in enumerate(coded):
                if ids is None:
                    coded[i] = self.words[words[i]] = self._word(words[i])
        return b"".join(coded)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; added tokens written out in it count as such."""
        parts = self.added_pattern.split(text or "") if self.added_pattern else [text or ""]
        return np.frombuffer(b"".join(self.added.get(p) or self._plain(p) for p in parts), np.uint32)

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """UTF-8 text of ``ids`` in parts: the tokens as the vocabulary writes them, a space between them."""
        return self.names.joined(ids)


@cache
def linear_bpe(path: str) -> LinearBpe:
    """One encoder per Python worker."""
    return LinearBpe(path)


def _sha256(parts: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row. A null text counts as empty and has no ids; other columns are not read."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bpe = linear_bpe(tokenizer)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "ids": [bpe.encode(t).astype(np.int32) for t in batch["text"]]})

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encode each text, decode its ids, and digest both.

    The ids are digested as decimal numbers with a space between them.  A text
    is encoded and decoded in the same task, so ids never leave it.  A null
    text counts as empty; other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = linear_bpe(tokenizer)
        for batch in batches:
            rows = []
            for ids in map(bpe.encode, batch["text"]):
                rows.append((len(ids), _sha256(bpe.decimals.joined(ids)), _sha256(bpe.decode(ids))))
            result = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            result.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield result

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table encoded and decoded again, as digests."""
    return round_trip_digests(spark.read.parquet(table_file(base_dir, "documents")), tokenizer_file("word_bpe_49k.json"))
