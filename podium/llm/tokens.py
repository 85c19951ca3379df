"""Byte-level BPE for texts of any length."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import tiktoken

#: How the vocabulary splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of so many blanks are encoded on their own: the pattern above fails on a million of them.
LONG = 100_000
_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG)


def vocabulary_file(path: str | None, name: str) -> bytes:
    """The content of a vocabulary file; without a path, of that name in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class ByteTokenizer:
    """The BPE of a rank file. ``special`` is a string that is one token of its own wherever it stands in a text."""

    def __init__(self, ranks: bytes, special: str | None = None):
        self.merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.special = special
        self.vocabulary = len(self.merges) + (special is not None)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        special = {self.special: len(self.merges)} if self.special else {}
        return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=self.merges, special_tokens=special)

    @cached_property
    def _usual(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG:
            return self._usual.encode_to_numpy(text, allowed_special="all")
        found = []
        for number, part in enumerate(text.split(self.special) if self.special else [text]):
            if number:
                found.append(np.array([len(self.merges)]))
            at = 0
            for run in _BLANKS.finditer(part):
                # the last blank of a run belongs to the word behind it
                end = run.end() - (run.end() < len(part))
                found += [self._usual.encode_to_numpy(part[at : run.start()]), self._whole.encode_to_numpy(part[run.start() : end])]
                at = end
            found.append(self._usual.encode_to_numpy(part[at:]))
        return np.concatenate(found)
