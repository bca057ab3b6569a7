"""Byte-level BPE ids of texts of any length, from a vocabulary of ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import regex

#: How the byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, where the text allows a cut.
SLICE = 400_000

#: A single space between two words: the split pattern always starts a new piece here.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
_LONG_SPACE = regex.compile(r"\s{%d,}" % SLICE)


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; ``folder`` defaults to $TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encoder(ranks: bytes, special_tokens: dict[str, int] | None = None) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids.

    The strings of ``special_tokens`` become single ids wherever they stand in
    a text; without them they are ordinary text.  Long texts are encoded in
    slices, and a very long run of white space by itself, because the split
    pattern would run out of stack on it; neither changes the ids.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = special_tokens or {}
    words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens=special)
    whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})

    def encode_words(text: str) -> np.ndarray:
        ids = words.encode(text, allowed_special="all") if special else words.encode_ordinary(text)
        return np.array(ids, "<u4")

    def sliced(text: str) -> list[np.ndarray]:
        ids, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + SLICE) if len(text) - at > SLICE else None
            to = cut.start() if cut else len(text)
            ids.append(encode_words(text[at:to]))
            at = to
        return ids

    def encode(text: str) -> np.ndarray:
        if len(text) <= SLICE:
            return encode_words(text)
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last space of a run belongs to the word that follows it.
            to = run.end() - (run.end() < len(text))
            ids += [*sliced(text[at:run.start()]), np.array(whole.encode_ordinary(text[run.start():to]), "<u4")]
            at = to
        return np.concatenate([*ids, *sliced(text[at:])])

    return encode
