"""Exact token counts and token ids of a byte-pair vocabulary stored as ranks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# How the vocabularies cut a text before merging bytes.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Characters beyond the first 65,536, such as emoji.
RARE_CHARACTER = re.compile("[\U00010000-\U0010ffff]")
# Pieces remembered per worker process, and the longest piece that is.
MEMO_PIECES = 300_000
MEMO_PIECE_CHARS = 40


def rank_file(name: str = "byte_bpe_50k", folder: str | None = None) -> str:
    """Path of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@lru_cache(maxsize=1)
def _common_pieces() -> Callable[[str], list[str]]:
    """Cuts texts like PIECE_PATTERN, but faster; only for those without rare characters.

    Python's own expressions know no character properties, so these are listed.
    """
    characters = "".join(map(chr, range(1 << 16)))
    letter, digit, space = ("".join(f"\\u{run.start():04x}-\\u{run.end() - 1:04x}" for run in regex.finditer(kind, characters))
                            for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    return re.compile(rf" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+").findall


class PieceMemo(dict):
    """What a vocabulary makes of each piece; pieces repeat so often that most are looked up."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in (line.split() for line in lines if line.strip())}
        # It only ever sees single pieces. PIECE_PATTERN would overflow its stack on long blank ones.
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=r"[\s\S]+",
                                           mergeable_ranks=ranks, special_tokens={})
        self._common, self._any = _common_pieces(), regex.compile(PIECE_PATTERN).findall

    def _values(self, text: str | None) -> Iterable:
        """What the vocabulary makes of the text's pieces in order."""
        pieces = self._any if text and not text.isascii() and RARE_CHARACTER.search(text) else self._common
        return map(self.__getitem__, pieces(text or ""))

    def __missing__(self, piece: str):
        value = self._value(self._encoding.encode_ordinary(piece))
        if len(piece) <= MEMO_PIECE_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = value
        return value


class TokenCounter(PieceMemo):
    """Counts tokens."""

    _value = staticmethod(len)

    def count(self, text: str | None) -> int:
        return sum(self._values(text))


class TokenEncoder(PieceMemo):
    """Turns texts into token ids and back."""

    @staticmethod
    def _value(tokens: list[int]) -> bytes:
        return np.array(tokens, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(self._values(text)), np.int32)

    def decode(self, tokens: Iterable[int]) -> str:
        return self._encoding.decode(list(tokens))


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    """The counter of a rank file, loaded once per worker process."""
    return TokenCounter(path)


@lru_cache(maxsize=4)
def token_encoder(path: str) -> TokenEncoder:
    """The encoder of a rank file, loaded once per worker process."""
    return TokenEncoder(path)
