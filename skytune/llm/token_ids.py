"""Token ids of whole texts with a byte-level tokenizer file, encoded once per distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from struct import Struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skytune.llm.blocks import in_blocks

# Byte-level splitting starts a new piece at a single space between two other
# characters; without white space in a row, that is every space.
SPACES_IN_A_ROW = re.compile(r"\s\s")
WORD_START = re.compile(r" (?<=\S )(?=\S)")
# The pieces that byte-level BPE merges within.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 500_000
CHARS_AT_ONCE = 8_000_000
ID_TYPE = np.dtype("<u4")
PACKED = [Struct(f"<{n}I").pack for n in range(32)]  # most pieces are a few tokens


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte, by the byte's Latin-1 code."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _unlike_plain(text: str) -> bool:
    """True if white space stands in a row or at an end, so that not every space starts a word."""
    return bool(SPACES_IN_A_ROW.search(text)) or text[:1].isspace() or text[-1:].isspace()


class WordEncoder:
    """Encodes texts like the tokenizer itself, remembering the ids of words and pieces seen before."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        if not isinstance(self.tokenizer.pre_tokenizer, ByteLevel):
            raise ValueError(f"{path} is not a byte-level tokenizer")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.space = self.letters[ord(" ")]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece, merged by the tokenizer's model."""
        ids = self.pieces.get(piece)
        if ids is None:
            if piece[1:].isalpha() and piece.isascii():  # only the space before the letters is written differently
                letters = self.space + piece[1:] if piece[0] == " " else piece
            else:
                letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
            tokens = self.model.tokenize(letters)
            ids = self.pieces[piece] = PACKED[len(tokens)](*[t.id for t in tokens]) if len(tokens) < len(PACKED) \
                else np.array([t.id for t in tokens], ID_TYPE).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of what stands between two spaces, with the space before it."""
        plain = word.rstrip(".,")
        if plain[1:].isalpha() and plain[0] == " ":  # letters, then perhaps stops: two pieces at most
            return self._piece(plain) + (self._piece(word[len(plain):]) if plain != word else b"")
        if any(s in word for s in self.special):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, ID_TYPE).tobytes()
        return b"".join(map(self._piece, PIECE.findall(word)))

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text; null is encoded like an empty text."""
        text = text or ""
        for known in (self.words, self.pieces):
            if len(known) > CACHED_WORDS:
                known.clear()
        first, *rest = WORD_START.split(text) if _unlike_plain(text) else text.split(" ")
        coded = [self._word(first) if first else b"", *map(self.words.get, rest)]
        if None in coded:
            for i, ids in enumerate(coded):
                if ids is None:
                    word = rest[i - 1]
                    coded[i] = self.words[word] = self._word(" " + word)
        return b"".join(coded)

    def _distinct(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with a space before it.

        When too many are known, those not seen since the last time are forgotten.
        """
        if len(self.words) > CACHED_WORDS // 2:
            self.earlier, self.words = self.words, {}
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        coded = list(map(self.words.get, words))
        for i, ids in enumerate(coded):
            if ids is None:
                word = words[i]
                coded[i] = self.words[word] = self.earlier.get(word) or self._word(" " + word)
        return coded

    def encode_all(self, texts: Sequence[str | None], end: bytes = b"") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of many texts, ``end`` behind each, a block at a time: all ids in a row, and how many each text has.

        Gives the ids of ``encode``, but looks up each distinct word of a block only once.
        """
        for block in in_blocks(texts, CHARS_AT_ONCE):
            heads, tails = [], []
            for text in block:
                if _unlike_plain(text):
                    heads.append(self.encode(text))
                    tails.append(None)
                else:
                    first, space, rest = text.partition(" ")
                    heads.append(self._word(first) if first else b"")
                    tails.append(rest if space else None)
            split = pc.split_pattern(pa.array(tails, pa.large_string()), " ")
            words = split.flatten().dictionary_encode()
            parts = [*self._distinct(words.dictionary.to_numpy(zero_copy_only=False).tolist()), end, *heads]

            # Each text is its head, its words and the end, all of them numbers of parts.
            count = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 2
            last = np.cumsum(count) - 1
            first = last - count + 1
            part = np.full(int(last[-1]) + 1, -1, np.int64)
            part[first] = len(words.dictionary) + 1 + np.arange(len(block))
            part[last] = len(words.dictionary)
            part[part < 0] = words.indices.to_numpy(zero_copy_only=False)

            length = np.fromiter(map(len, parts), np.int64, len(parts)) // ID_TYPE.itemsize
            start = np.cumsum(length) - length
            n = length[part]
            at = np.repeat(start[part] - (np.cumsum(n) - n), n)
            at += np.arange(len(at))
            yield np.frombuffer(b"".join(parts), ID_TYPE)[at], np.add.reduceat(n, first)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)
