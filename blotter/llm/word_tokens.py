"""Token ids by a tokenizer of lower-case words that drops white space.

The ids of a text are then those of its blank-separated runs in order, and
texts repeat their words.  So each run is encoded once and looked up from
then on.  Runs of Latin letters, digits and ASCII signs are cut into words
here, so that "word", "Word" and "word," share the work; all others go to the
tokenizers library whole.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

from blotter.llm.bpe import _byte_of_character
from blotter.llm.words import pieces_at_blanks

# Runs that are cut here, and how the tokenizer cuts them once they are in lower case.
LATIN_RUN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
SPECIAL_START = "<|"
# Longer runs are encoded each time, and a table is emptied when it is full.
KEPT_BYTES = 64
KEPT = 1 << 19

_CHARACTER_OF_BYTE = {byte: character for character, byte in _byte_of_character().items()}


class _Table(dict):
    """Packed token ids by text; a missing one is encoded when it is asked for."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, text):
        ids = self.encode(text)
        if len(text) <= KEPT_BYTES:
            if len(self) >= KEPT:
                self.clear()
            self[text] = ids
        return ids


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts by a tokenizer's JSON text, with tables that all its texts share."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = _Table(self._word)
        self.runs = _Table(self._run)

    def _word(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_CHARACTER_OF_BYTE))
        return _pack([t.id for t in tokens])

    def _run(self, run: bytes) -> bytes:
        text = run.decode()
        if LATIN_RUN.fullmatch(text) and SPECIAL_START not in text:
            return b"".join(map(self.words.__getitem__, LATIN_WORD.findall(text.lower())))
        return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; special tokens are recognised."""
        return b"".join(b"".join(map(self.runs.__getitem__, piece.split())) for piece in pieces_at_blanks(text.encode()))


@lru_cache(maxsize=2)
def load_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON text, shared by the tasks of a Python worker."""
    return WordEncoder(tokenizer)
