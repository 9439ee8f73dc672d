"""Byte-level BPE tokenizers, read from a tokenizer's JSON file.

Ids are those of the `tokenizers` library; `tiktoken` finds most of them, some six times faster.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARACTERS = 1 << 18
# A blank between two words: no token reaches over it, but for the next word's own blank in front.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# The fast tokenizer's regular expressions overflow on longer runs of white space.
LONG_BLANK = re.compile(r"\s{65536}")


def parts(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """Parts of a text that can be tokenized by themselves. Joined by single blanks, they give the text.

    A part is longer than ``size`` only as far as the text has no single blank between two words.
    """
    start = 0
    while len(text) - start > size:
        found = BETWEEN_WORDS.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.end()
    yield text[start:]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter in which byte-level vocabularies spell their tokens.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteBpe:
    """One tokenizer. With ``special``, its control strings in a text get ids of their own; else they are plain text."""

    def __init__(self, file: bytes, special: bool):
        import tiktoken
        described = json.loads(file)
        letters = byte_letters()
        added = {token["content"]: token["id"] for token in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in added}
        self.tokens = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, i in ranks.items():
            self.tokens[i] = token
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if special else {})
        self._allowed = set(added) if special else set()
        self._file = file

    @cached_property
    def _whole(self):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self._file.decode())
        tokenizer.encode_special_tokens = not self._allowed
        return tokenizer

    def encode_part(self, part: str) -> np.ndarray:
        if len(part) >= 65536 and LONG_BLANK.search(part):
            return np.array(self._whole.encode(part, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(part, allowed_special=self._allowed, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text of any length."""
        return np.concatenate([self.encode_part(" " * (i > 0) + part) for i, part in enumerate(parts(text))])


@lru_cache(maxsize=4)
def byte_bpe(file: bytes, special: bool = True) -> ByteBpe:
    """The tokenizer of a JSON file's contents, built once per Python process."""
    return ByteBpe(file, special)
