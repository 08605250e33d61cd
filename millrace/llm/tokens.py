"""Byte-level BPE token ids from a public tokenizer's vocabulary file."""

from __future__ import annotations

import json
import os
import re
from functools import partial

import tiktoken

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: A single blank between two other characters always starts a new token, so a
#: text may be cut there without changing its ids.
SAFE_CUT = re.compile(r"(?<=[^\s]) (?=[^\s])")
SLICE_CHARS = 1 << 20


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """The printable symbol that vocabulary files write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class PerProcess(dict):
    """A cache that stays behind when functions are sent to tasks."""

    def __reduce__(self):
        return PerProcess, ()


_encoders = PerProcess()


def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE vocabulary in JSON; ids are merge ranks.

    The vocabulary's added tokens part a text and have ids of their own.
    """
    if vocabulary in _encoders:
        return _encoders[vocabulary]
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    if any(" " in content for content in special):
        raise ValueError("an added token with a blank could lie across a place where texts are cut")
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    _encoders[vocabulary] = tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT_PATTERN,
                                              mergeable_ranks=ranks, special_tokens=special)
    return _encoders[vocabulary]


def slices(text: str, size: int = SLICE_CHARS) -> list[str]:
    """The text in parts of about ``size`` characters that encode on their own."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.start()
    parts.append(text[start:])
    return parts


def encode(text: str | None, vocabulary: str) -> list[int]:
    """Token ids of a text; none for NULL."""
    encode_part = partial(encoder(vocabulary).encode, allowed_special="all")
    if not text:
        return []
    if len(text) <= SLICE_CHARS:
        return encode_part(text)
    return [token for part in slices(text) for token in encode_part(part)]
