"""Byte-level BPE encoding and decoding of whole texts.

A long text is encoded as a tree: its halves are encoded on their own, down
to leaves of a bounded size, and joined pairwise.  At a join, a window around
it is encoded again and grows until its outer tokens agree with both halves;
from there on the halves' tokens are what the whole text would give.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level BPE cuts a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts of more characters are encoded as a tree with leaves of this size.
LEAF_CHARS = 1 << 16
# Characters on each side of a join that are encoded again at first.
WINDOW_CHARS = 256
# Tokens that must agree on each side of a window.
AGREEING = 8


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON text, whose ids follow the merge order."""
    parsed = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _halves_joined(encoding: tiktoken.Encoding, sizes: np.ndarray, text: bytes, cut: int,
                   left: np.ndarray, right: np.ndarray, window: int) -> np.ndarray:
    """Tokens of ``text`` from those of its parts before and after byte ``cut``."""
    left_at = np.concatenate([[0], np.cumsum(sizes[left])])
    right_at = cut + np.concatenate([[0], np.cumsum(sizes[right])])
    inside = lambda at: 0 < at < len(text) and text[at] & 0xC0 == 0x80  # within a character
    while True:
        i = max(0, int(np.searchsorted(left_at, cut - window, "right")) - 1)
        j = min(len(right), int(np.searchsorted(right_at, cut + window)))
        while inside(left_at[i]):
            i -= 1
        while inside(right_at[j]):
            j += 1
        middle = _encode(encoding, text[left_at[i] : right_at[j]].decode())
        same_left = i == 0 or np.array_equal(middle[:AGREEING], left[i : i + AGREEING])
        same_right = j == len(right) or np.array_equal(middle[-AGREEING:], right[max(0, j - AGREEING) : j])
        if same_left and same_right:
            return np.concatenate([left[:i], middle, right[j:]])
        window *= 2


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.asarray(encoding.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)


@lru_cache(maxsize=2)
def _token_bytes(encoding: tiktoken.Encoding) -> np.ndarray:
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def encode_text(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS) -> np.ndarray:
    """Token ids of one text, as a tree of halves if it is longer than ``leaf``."""
    if len(text) <= leaf:
        return _encode(encoding, text)
    cut = len(text) // 2
    left, right = (encode_text(encoding, t, leaf, window) for t in (text[:cut], text[cut:]))
    raw = text.encode()
    return _halves_joined(encoding, _token_bytes(encoding), raw, len(text[:cut].encode()), left, right, window)


def read_vocabulary(path: str) -> str:
    """Text of a tokenizer's JSON file on the driver; tasks get it with the function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, vocabulary: str, leaf: int = LEAF_CHARS) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer; its special
    tokens are recognised in the text.  A null text counts as empty and has
    no ids.
    """

    @F.arrow_udf(returnType="binary")
    def run(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(vocabulary)
        return pa.array(
            (encode_text(encoding, t.as_py() or "", leaf).astype("<u4").tobytes() for t in texts), pa.binary()
        )

    return run(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Text of packed token ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf(returnType="string")
    def run(packed: pa.Array) -> pa.Array:
        encoding = load_encoding(vocabulary)
        return pa.array((encoding.decode(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed), pa.string())

    return run(ids)


def unpack(ids: Column) -> Column:
    """Packed token ids as an array of numbers."""
    digits = F.hex(ids)
    place = lambda i, k: F.substring(digits, 8 * i + 2 * k + 1, F.lit(2))
    number = lambda i: F.conv(F.concat(*(place(i, k) for k in (3, 2, 1, 0))), 16, 10).cast("int")
    n = (F.length(ids) / 4).cast("int")
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), number)).otherwise(
        F.array().cast("array<int>")
    )
